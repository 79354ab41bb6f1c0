"""Helpers for starting and supervising streaming queries."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow import files
from kerbflow.session import overridden, is_local_mode
from kerbflow.sinks.outputs import OutputMode, Output

# For state that grows with the sensor count: off-heap RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For state with one row per minute. Only partial aggregates are shuffled, and each additional
# partition would just add an empty state file to every batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_POLL_SECONDS = 1


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query named after its checkpoint path, resuming from the checkpoint if it exists.

    With a ``trigger`` such as ``"1 minute"`` it runs until stopped. Without one it processes
    all available data and terminates. ``settings`` apply to this query only.
    """
    query_name = "/".join(checkpoint.rstrip("/").split("/")[-3:])
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    writer = (
        writer.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
    )
    with overridden(
        spark, {**_get_local_mode_settings(spark, checkpoint), **(settings or {})}
    ):
        return writer.start()


def _get_local_mode_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return local-mode settings that avoid fixed overhead only worthwhile on a cluster."""
    if not is_local_mode(spark):
        return {}
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(min(shuffle_partitions, parallelism))
    }
    if files.is_local_path(spark, checkpoint):
        # The default manager spawns several shell commands for each file it renames on local disk.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        )
    return settings


def publish(
    stream_df: DataFrame,
    output: Output,
    checkpoint: str,
    trigger: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes ``stream_df`` to ``output``."""
    # No-data micro-batches can emit finalized rows in append mode, but never update a row.
    no_data_settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": output.mode
        == OutputMode.APPEND
    }
    writer = output.writer(stream_df).outputMode(output.mode.value)
    settings = {**no_data_settings, **(settings or {})}
    return start_query(stream_df.sparkSession, writer, checkpoint, trigger, settings)


def supervise_queries(
    queries: Iterable[StreamingQuery],
    on_poll: Callable[[StreamingQuery], StreamingQuery] = lambda query: query,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``queries`` may start them lazily; startup failures are handled the same way. ``on_poll`` is
    called on each about every second, and once after it terminates. It may return a replacement.
    """
    running = []
    try:
        running.extend(queries)
        while running:
            running[0].awaitTermination(_POLL_SECONDS)
            terminated = [query for query in running if not query.isActive]
            for i, query in enumerate(running):
                running[i] = on_poll(query)
            for query in terminated:
                query.awaitTermination()
                running.remove(query)
    finally:
        for query in running:
            query.stop()
