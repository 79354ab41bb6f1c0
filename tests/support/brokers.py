"""A mock Kafka connector with the same columns and options, backed by Parquet directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def mock_kafka(monkeypatch: pytest.MonkeyPatch, root: Path) -> None:
    """Patch ``format("kafka")`` to read and write ``<root>/<bootstrap host>/<topic>``."""

    def get_topic_path(options: dict[str, str], topic_option: str) -> str:
        host = options["kafka.bootstrap.servers"].partition(":")[0]
        return str(root / host / options[topic_option])

    def configure_reader(reader, options):
        path = get_topic_path(options, "subscribe")
        return reader.format("parquet").schema(KAFKA_RECORD_SCHEMA).option("path", path)

    def configure_writer(writer, options):
        def write_batch(batch_df, batch_id):
            binary_df = batch_df.select(
                *[F.col(name).cast("binary") for name in batch_df.columns]
            )
            binary_df.write.mode("append").parquet(get_topic_path(options, "topic"))

        return writer.foreachBatch(write_batch)

    def patch_format(target_class: type, configure) -> None:
        original_format = target_class.format

        def mock_format(self, source):
            if source != "kafka":
                return original_format(self, source)
            return SimpleNamespace(options=lambda **options: configure(self, options))

        monkeypatch.setattr(target_class, "format", mock_format)

    patch_format(DataFrameReader, configure_reader)
    patch_format(DataStreamReader, configure_reader)
    patch_format(DataStreamWriter, configure_writer)
