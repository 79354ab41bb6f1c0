"""Per-minute totals over deduplicated messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import MINUTE, to_interval_string, floor_timestamp
from kerbflow.operators.readings import is_valid, timed_readings
from kerbflow.operators.totals import (
    DEFAULT_LATENESS,
    WATERMARK_COLUMN,
    apply_watermark,
)
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.runner import LARGE_STATE_SETTINGS


def compute_deduplicated_minute_totals(
    records: DataFrame, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Count distinct valid readings, and how many are occupied, per event-time minute.

    Duplicates share a sensor, event time and occupancy flag. They are removed by an aggregation,
    because streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to one task.
    """
    readings = apply_watermark(
        timed_readings(records).filter(is_valid()), "event_time", lateness
    )
    minute_window = F.window(WATERMARK_COLUMN, to_interval_string(MINUTE))
    deduplicated = readings.groupBy(
        minute_window, "node_id", "event_time", "occupied"
    ).count()
    return (
        deduplicated.groupBy(
            "window", floor_timestamp("event_time", MINUTE).alias("minute_start")
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("occupied").alias("slot_occupancy"),
        )
        .drop("window")
    )


def dedup_totals_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Publish final deduplicated per-minute totals for lane 3. Open windows are not emitted."""
    run = StreamRun(spark, data_dir, "dedup_totals_stream", deployment)
    totals = compute_deduplicated_minute_totals(
        run.records("lane3_records"), deployment.lateness
    )
    return run.append(totals, LARGE_STATE_SETTINGS)
