"""SparkSession creation and configuration helpers.

These settings do not affect results: jobs return the same rows in any session,
regardless of its time zone.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries replan every micro-batch. Cache generated code and share it across queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark remove a lineage checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

STREAM_SPLIT_BYTES_CONF = "spark.kerbflow.streamSplitBytes"

_OPEN_COST_BYTES_CONF = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_DEFAULT_STREAM_SPLIT_SIZE = "16m"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_override_lock = threading.RLock()


def build_session(
    app_name: str = "kerbflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "ERROR",
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.startswith("local")


def allow_small_splits(spark: SparkSession) -> None:
    """Lower the file open cost in local mode so small files are split, unless already configured.

    Messages compress about 15x, so Spark's minimum split of 4 MB holds half a million
    of them and would leave all but one core idle. Large inputs are unaffected.
    """
    if is_local_mode(spark) and spark.conf.get(_OPEN_COST_BYTES_CONF, None) is None:
        spark.conf.set(_OPEN_COST_BYTES_CONF, "256k")


def limit_split_size(spark: SparkSession) -> None:
    """Cap the session's file split size at ``spark.kerbflow.streamSplitBytes``.

    Spark's default 128 MB split holds about ten million messages, which a single streaming task
    would cache or sort at once. A file stream reads this setting on every micro-batch, from the
    session that defined the stream.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_split_size = spark.conf.get(STREAM_SPLIT_BYTES_CONF, _DEFAULT_STREAM_SPLIT_SIZE)
    if parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_CONF)) > parse_bytes(
        max_split_size
    ):
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, max_split_size)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several output partitions concurrently, unless already configured.

    By default, Spark buffers all of a task's rows to sort them by partition. With this setting,
    it only sorts the rows remaining after the eighth partition. A stream reads the setting from
    the session that defined it.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, "8")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    with _override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
