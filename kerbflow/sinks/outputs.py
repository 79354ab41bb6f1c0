"""Streaming sinks. Each builds a ``DataStreamWriter`` for a streaming DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbflow import files
from kerbflow.session import enable_concurrent_writers
from kerbflow.sinks.batches import LatestRowsTable, create_empty_df
from kerbflow.sources.topics import KAFKA_PREFIX, KafkaTopic

CONSOLE_ADDRESS = "console"

_KAFKA_RECORD_COLUMNS = ("key", "value")
# Spark shows 20 rows by default. A large limit is safe because no memory is preallocated for it.
_MAX_CONSOLE_ROWS = 2**31 - 1


class OutputMode(StrEnum):
    """Streaming output mode: emit a row once it is final, or on every update."""

    APPEND = "append"
    UPDATE = "update"


@dataclass(frozen=True)
class KafkaOutput:
    """A Kafka sink for ``key`` and ``value`` columns, with at-least-once delivery."""

    topic: KafkaTopic
    mode: OutputMode

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that publishes ``df`` to the topic."""
        options = self.topic.options(topic=self.topic.name)
        return (
            df.select(*_KAFKA_RECORD_COLUMNS)
            .writeStream.format("kafka")
            .options(**options)
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the key and value of all retained records, cast to their types in ``schema``."""
        options = self.topic.options(subscribe=self.topic.name)
        records_df = spark.read.format("kafka").options(**options).load()
        return records_df.select(
            *[F.col(name).cast(schema[name].dataType) for name in _KAFKA_RECORD_COLUMNS]
        )


@dataclass(frozen=True)
class ConsoleOutput:
    """A console sink with no truncation. Batches are collected to the driver, so keep them small."""

    mode: OutputMode

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that prints ``df`` to the console."""
        return df.writeStream.format("console").options(
            truncate=False, numRows=_MAX_CONSOLE_ROWS
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet sink. Spark's metadata log excludes files from failed batches."""

    path: str
    partition_by: Sequence[str] = ()
    mode: ClassVar[OutputMode] = OutputMode.APPEND

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that appends ``df`` to the table."""
        if self.partition_by:
            enable_concurrent_writers(df.sparkSession)
        writer = df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed rows. The result is empty if the stream has never started."""
        if not files.glob_paths(spark, self.path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)


@dataclass(frozen=True)
class ChangeLog:
    """A Parquet changelog sink with last-write-wins semantics per ``key``.

    If ``echo`` is set, each batch is also printed to the console after it is written.
    """

    path: str
    key: Sequence[str]
    echo: bool = False
    mode: ClassVar[OutputMode] = OutputMode.UPDATE

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that writes ``df`` to the changelog."""
        table = LatestRowsTable(df.sparkSession, self.path, df.schema, self.key)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.committed(batch_id):
                # The upstream aggregation only commits its state if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            table.write(batch_df, batch_id)
            if self.echo:
                table.written_by(batch_id).show(_MAX_CONSOLE_ROWS, truncate=False)

        return df.writeStream.foreachBatch(write_batch)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the latest row for each key."""
        return LatestRowsTable(spark, self.path, schema, self.key).read()


StoredOutput = AppendTable | ChangeLog
Output = KafkaOutput | ConsoleOutput | StoredOutput


def open_output(address: str, mode: OutputMode, key: Sequence[str]) -> Output:
    """Create a sink for a ``kafka://`` address, ``console`` or a path. ``key`` identifies a row."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaOutput(KafkaTopic.at(address), mode)
    if address == CONSOLE_ADDRESS:
        return ConsoleOutput(mode)
    return (
        AppendTable(address) if mode == OutputMode.APPEND else ChangeLog(address, key)
    )
