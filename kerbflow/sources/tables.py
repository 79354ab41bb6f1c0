"""Readers for the Parquet tables in a data directory."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.reports import complete_reports, compute_hourly_peaks
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.session import allow_small_splits

LANES = (1, 2, 3)


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def lane_table(lane: int) -> str:
    """Return the name of the table that holds a lane's records."""
    return f"lane{lane}_records"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table using its declared schema."""
    allow_small_splits(spark)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def union_lanes(read_fn: Callable[[str], DataFrame], lanes: Iterable[int]) -> DataFrame:
    """Read each lane's table with ``read_fn``, add a ``lane`` column and union the results."""
    lane_dfs = [
        read_fn(lane_table(lane)).withColumn("lane", F.lit(lane)) for lane in lanes
    ]
    return reduce(DataFrame.unionByName, lane_dfs)


def read_lanes(
    spark: SparkSession, data_dir: str, lanes: Iterable[int] = LANES
) -> DataFrame:
    """Read the records of the given lanes into one DataFrame with a ``lane`` column."""
    return union_lanes(lambda table: read_table(spark, data_dir, table), lanes)


def read_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the totals feed from ``data_dir`` and compute its hourly peaks."""
    return compute_hourly_peaks(
        complete_reports(read_table(spark, data_dir, "feed_records"))
    )
