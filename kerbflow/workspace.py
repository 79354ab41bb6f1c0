"""Where jobs keep what must outlive an executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbflow import files
from kerbflow.session import is_local_mode


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        if not is_local_mode(spark) and files.is_local_path(spark, shared_dir):
            warnings.warn(
                f"{shared_dir} must be mounted on every machine.", stacklevel=2
            )
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    shared_dir = tempfile.mkdtemp(prefix="kerbflow-")
    spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one job run's checkpoints and tables."""
    return f"{get_shared_dir(spark)}/kerbflow/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_dataframe``, but for large DataFrames: Parquet uses far less storage."""
    return materialize_as_parquet(rows, new_run_dir(rows.sparkSession, "table"))


def materialize_as_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
