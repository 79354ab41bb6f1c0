"""Measure how duplicate messages inflate the totals, and build a deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.readings import is_valid, timed_readings
from kerbflow.operators.totals import get_readings_with_processing_time
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sources.tables import read_lanes, read_table
from kerbflow.workspace import new_run_dir, materialize_as_parquet


def compute_overcount_by_minute(records: DataFrame) -> DataFrame:
    """Compare each minute's published total with the number of slots last reported as occupied."""
    valid_reading = F.when(is_valid(), F.struct(*ARRIVAL_ORDER, "occupied"))
    return (
        get_readings_with_processing_time(records)
        .groupBy("processing_time", "node_id")
        .agg(
            F.count("*").alias("message_count"),
            F.sum("occupied").alias("message_total"),
            F.max(valid_reading)["occupied"].alias("last_flag"),
        )
        .groupBy("processing_time")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.coalesce(F.sum("message_total"), F.lit(0)).alias("message_total"),
            F.count("last_flag").alias("sensor_count"),
            F.count_if(F.col("last_flag") == 1).alias("taken_slots"),
        )
        .withColumn("excess", F.col("message_total") - F.col("taken_slots"))
    )


def repeat_inflation_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far duplicates and fault codes shift lane 1 totals from actual occupancy."""
    return compute_overcount_by_minute(read_table(spark, data_dir, "lane1_records"))


def deduplicate_readings(records: DataFrame) -> DataFrame:
    """Return one valid reading per sensor and event time. Requires a ``lane`` column.

    The earliest arrival in the lowest-numbered lane is kept, so the other lanes only fill gaps
    in the live lane.
    """
    return (
        timed_readings(records)
        .filter(is_valid())
        .groupBy("event_time", "node_id")
        .agg(
            F.min(F.struct("lane", *ARRIVAL_ORDER, "occupied")).alias("winner"),
            F.count("*").alias("copy_count"),
            (F.min("occupied") != F.max("occupied")).alias("conflicting"),
        )
        .select(
            "node_id",
            "event_time",
            "winner.lane",
            "winner.occupied",
            "winner.broker_time",
            "copy_count",
            "conflicting",
        )
    )


def lanes_merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three lanes into one deduplicated Parquet table and read it back."""
    deduplicated = deduplicate_readings(read_lanes(spark, data_dir))
    return materialize_as_parquet(
        deduplicated, new_run_dir(spark, "lanes_merged_readings")
    )
