"""Streaming sources of broker records, backed by a Kafka topic or a Parquet directory.

Both produce the columns of ``schemas.BROKER_RECORD_SCHEMA``, so jobs are source-agnostic.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import files
from kerbflow.operators.lookup import lookup_join
from kerbflow.schemas import BROKER_RECORD_SCHEMA
from kerbflow.session import allow_small_splits, limit_split_size
from kerbflow.sinks.batches import SnapshotTable

KAFKA_PREFIX = "kafka://"

# Split skewed partitions, so that one task does not read and parse a gateway's entire burst.
_RECORDS_PER_TASK = 250_000

# Above this many files, exclude the backlog with an anti join instead of an IN list in the plan.
_MOST_NAMED_FILES = 10_000

# Maps each broker record column to its name in the Kafka connector.
_KAFKA_COLUMNS = {
    "record_offset": "offset",
    "partition_no": "partition",
    "topic": "topic",
    "broker_time": "timestamp",
    "timestamp_type": "timestampType",
    "record_key": "key",
    "record_value": "value",
}


class StartPosition(StrEnum):
    """The starting position for a stream's first run. Later runs resume from the checkpoint."""

    NEWEST = "newest"
    EARLIEST = "earliest"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    brokers: str
    name: str
    more_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, address: str) -> Self:
        """Parse an address like ``kafka://host:port[,host:port]/topic[?option=value&...]``."""
        parts = urlsplit(address)
        name = parts.path.strip("/")
        if not parts.netloc or not name:
            redacted_address = address.partition("?")[0]
            raise ValueError(
                f"Expected {KAFKA_PREFIX}host:port/topic, got {redacted_address!r}."
            )
        return cls(parts.netloc, name, dict(parse_qsl(parts.query)))

    def options(self, **defaults: str) -> dict[str, str]:
        """Return the Kafka connector options. Options in the address override ``defaults``."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            **defaults,
            **self.more_options,
        }


def topic_address(cluster: str, topic: str) -> str:
    """Build a topic address. ``cluster`` is ``kafka://host:port[?options]`` or a directory."""
    base, separator, options = cluster.partition("?")
    return f"{base.rstrip('/')}/{topic}{separator}{options}"


@dataclass(frozen=True)
class KafkaSource:
    """A streaming source that reads broker records from a Kafka topic."""

    topic: KafkaTopic
    start: StartPosition = StartPosition.NEWEST
    records_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        """Return the Kafka reader options."""
        options = {
            "subscribe": self.topic.name,
            "startingOffsets": (
                "latest" if self.start == StartPosition.NEWEST else "earliest"
            ),
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return self.topic.options(**options)

    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """Read the topic as a stream. The connector persists its own starting offsets."""
        records = spark.readStream.format("kafka").options(**self.options()).load()
        return records.select(*_KAFKA_COLUMNS.values()).toDF(*_KAFKA_COLUMNS)


@dataclass(frozen=True)
class FolderSource:
    """A streaming source that reads broker records from Parquet files added to a directory."""

    path: str
    start: StartPosition = StartPosition.NEWEST
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """Read the directory as a stream. ``NEWEST`` requires the query's ``checkpoint``."""
        allow_small_splits(spark)
        limit_split_size(spark)
        reader = spark.readStream.schema(BROKER_RECORD_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        records = reader.parquet(self._streamable_path(spark))
        if self.start == StartPosition.EARLIEST:
            return records
        if checkpoint is None:
            raise ValueError(
                "A folder can only start at its newest file with a checkpoint."
            )
        return self._without_backlog(records, checkpoint)

    def _streamable_path(self, spark: SparkSession) -> str:
        """Return the path, as a glob for a single file because streams reject plain file paths."""
        if not files.is_file(spark, self.path):
            return self.path
        return f"{self.path[:-1]}[{self.path[-1]}]"

    def _without_backlog(self, records: DataFrame, checkpoint: str) -> DataFrame:
        """Exclude records from files that already existed when the stream first started.

        Their paths are persisted with the checkpoint, so a restart skips no additional files.
        A short list is pushed down to Spark's file listing, so those files are never opened.
        """
        spark = records.sparkSession
        backlog_table = SnapshotTable(spark, f"{checkpoint}/backlog", "file string")
        if not backlog_table.committed():
            reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
            backlog_table.write(
                reader.load(self.path).select(_file_path().alias("file"))
            )
        backlog = backlog_table.newest()
        backlog_paths = [row.file for row in backlog.head(_MOST_NAMED_FILES + 1)]
        if len(backlog_paths) <= _MOST_NAMED_FILES:
            return records.filter(~_file_path().isin(backlog_paths))
        records_with_path = records.withColumn("file", _file_path())
        return lookup_join(records_with_path, backlog, ["file"], how="left_anti").drop(
            "file"
        )


def _file_path() -> Column:
    """Return a row's source file path without the URI scheme, whose format varies by reader."""
    return F.regexp_replace("_metadata.file_path", r"^[\w+.-]+:/+", "")


RecordSource = KafkaSource | FolderSource


def open_source(
    address: str, start: StartPosition = StartPosition.NEWEST, cap: int | None = None
) -> RecordSource:
    """Create a source for a ``kafka://`` URL or path. ``cap`` limits records or files per batch."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaSource(KafkaTopic.at(address), start, cap)
    return FolderSource(address, start, cap)
