"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from kerbflow import files
from kerbflow.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ROW_GROUP_BYTES = 128 << 20
_MIN_PARTITION_BYTES = 512 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table. A single file that may be one row group is repartitioned for parallelism."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if files.is_file(spark, path):
        [(_, size, _)] = files.get_path_fingerprint(spark, path)
        n_partitions = min(
            spark.sparkContext.defaultParallelism, size // _MIN_PARTITION_BYTES
        )
        if n_partitions > 1 and size <= _ROW_GROUP_BYTES:
            return df.repartition(n_partitions)
    return df


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
