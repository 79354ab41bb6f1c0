"""Scratch storage that lets an operator's intermediate tables survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbflow import files
from kerbflow.session import overridden
from kerbflow.workspace import new_run_dir, materialize_as_parquet

_SPARK_CONF = {
    # Once a step's table is written, nothing will read its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir`` for the length of a ``with`` block.

    The tables of ``step`` are removed when the block ends. That of ``result`` stays, because the
    caller's DataFrame reads it.
    """

    def __init__(self, spark: SparkSession, operator: str) -> None:
        self._spark = spark
        self._folder = new_run_dir(spark, operator)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        files.delete_directory(self._spark, f"{self._folder}/steps")

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use inside the ``with`` block."""
        return self._stored(df, f"steps/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use after the ``with`` block."""
        return self._stored(df, "result")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        with overridden(self._spark, _SPARK_CONF):
            return materialize_as_parquet(df, f"{self._folder}/{name}")
