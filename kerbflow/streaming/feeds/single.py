"""Single-query feeds, as standalone jobs for trial runs or deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.lookup import lookup_join
from kerbflow.operators.readings import get_readings_with_sensor_id, timed_readings
from kerbflow.operators.totals import (
    DEFAULT_CARPARK_ID,
    Clock,
    try_cast_int,
    compute_carpark_totals,
    get_readings_with_processing_time,
    entry_weights,
    compute_zone_totals,
)
from kerbflow.sinks.outputs import AppendTable, ChangeLog
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.feeds import views
from kerbflow.streaming.runner import LARGE_STATE_SETTINGS, SMALL_STATE_SETTINGS


def zone_display_feed(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Publish lane 1 totals per zone and minute, and return the latest record for each."""
    run = StreamRun(spark, data_dir, "zone_display_feed", deployment)
    records = run.records("lane1_records")
    zone_entries = run.zone_file_entries(entry_weights)

    def build_stream() -> DataFrame:
        return views.build_zone_view(
            records, zone_entries, run.clock(), deployment.lateness
        ).records()

    output = ChangeLog(run.output_path, views.RECORD_KEY)
    return run.publish(build_stream, output, LARGE_STATE_SETTINGS).select(
        "key", "value"
    )


def led_display_feed(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    board_id: str = views.DEFAULT_BOARD_ID,
) -> DataFrame:
    """Publish per-minute lane 1 totals to the LED board, and return the latest line for each."""
    run = StreamRun(spark, data_dir, "led_display_feed", deployment)
    records = run.records("lane1_records")
    view = views.board_view(records, board_id, run.clock(), deployment.lateness)
    published_df = run.update(view.records(), views.RECORD_KEY, SMALL_STATE_SETTINGS)
    return published_df.select(
        F.col("total_time").alias("processing_time"), "key", "value"
    )


def carpark_total_feed(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    carpark_id: int = DEFAULT_CARPARK_ID,
) -> DataFrame:
    """Publish final per-minute totals for lane 1. The latest minute is still open and is omitted."""
    run = StreamRun(spark, data_dir, "carpark_total_feed", deployment)
    return run.append(
        stream_total_records(run, carpark_id), SMALL_STATE_SETTINGS
    ).select("key", "value")


def stream_total_records(
    run: StreamRun, carpark_id: int = DEFAULT_CARPARK_ID
) -> DataFrame:
    """Return the stream of output records for the lane 1 total feed."""
    records = run.records("lane1_records")
    return views.minute_total_view(
        records, carpark_id, run.clock(), run.deployment.lateness
    ).records()


def compute_batch_totals(records: DataFrame) -> DataFrame:
    """Compute the car park total per micro-batch, keyed by the batch's wall-clock timestamp."""
    return compute_carpark_totals(
        get_readings_with_processing_time(records, Clock.WALL), "processing_time"
    )


def console_total_monitor(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Print each lane 1 batch total to the console, and return a summary of the printed totals."""
    run = StreamRun(spark, data_dir, "console_total_monitor", deployment)
    output = ChangeLog(run.output_path, ["processing_time"], echo=True)
    published_df = run.publish(
        lambda: compute_batch_totals(run.records("lane1_records")),
        output,
        SMALL_STATE_SETTINGS,
    )
    return published_df.groupBy("carpark_id").agg(
        F.sum("slot_occupancy").alias("slot_occupancy"),
        F.count("*").alias("batch_count"),
        F.max("processing_time").alias("last_processing_time"),
    )


def zone_totals_by_event_time(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Publish the final total per zone and event time for lane 2."""
    run = StreamRun(spark, data_dir, "zone_totals_by_event_time", deployment)
    readings = timed_readings(run.records("lane2_records"))
    zone_entries = run.zone_entries(entry_weights)

    def build_stream() -> DataFrame:
        totals = compute_zone_totals(
            readings, zone_entries, "event_time", deployment.lateness
        )
        return totals.select("event_time", "zone_id", try_cast_int("zone_occupancy"))

    return run.publish(build_stream, AppendTable(run.output_path), LARGE_STATE_SETTINGS)


def join_readings_to_zones(records: DataFrame, zone_entries: DataFrame) -> DataFrame:
    """Join readings to the zone map, one row per matching entry. Unmapped sensors are dropped."""
    return lookup_join(
        get_readings_with_sensor_id(records), zone_entries, ["node_id"]
    ).select(
        "partition_no", "record_offset", "broker_time", "node_id", "occupied", "zone_id"
    )


def readings_with_zone(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Enrich lane 1 readings with their zones, for consumers that need slot-level data."""
    run = StreamRun(spark, data_dir, "readings_with_zone", deployment)
    records = run.records("lane1_records")
    zone_entries = run.zone_entries(lambda df: df)
    return run.publish(
        lambda: join_readings_to_zones(records, zone_entries),
        AppendTable(run.output_path),
    )
