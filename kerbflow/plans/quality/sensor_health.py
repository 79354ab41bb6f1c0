"""Sensor health metrics for maintenance: missed minutes, invalid flags, flapping, stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    shift_timestamp,
    to_window_index,
)
from kerbflow.operators.readings import is_valid, get_readings_with_sensor_id
from kerbflow.operators.runs import compute_sensor_runs, build_sensor_sequences
from kerbflow.operators.sequences import running_total, slice_sequences
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships
from kerbflow.workspace import checkpoint_to_parquet

FLAPPING_WINDOW = timedelta(minutes=10)


def compute_sensor_health(records: DataFrame) -> DataFrame:
    """Compute health metrics for each sensor with readings. Metrics with no data default to 0.

    ``peak_changes`` is the maximum number of state changes in any ten-minute window, and
    ``longest_steady_seconds`` is the longest period over which its valid readings were unchanged.
    """
    decoded = get_readings_with_sensor_id(records).select(
        "node_id", "occupied", *ARRIVAL_ORDER
    )
    readings = checkpoint_to_parquet(decoded)
    runs = compute_sensor_runs(
        build_sensor_sequences(readings, lambda df: df.filter(is_valid()))
    )
    return (
        _compute_traffic_metrics(readings)
        .join(_compute_stability_metrics(runs.rows), "node_id", "left")
        .fillna(0)
    )


def _compute_traffic_metrics(readings: DataFrame) -> DataFrame:
    """Count messages, invalid messages and active minutes per sensor.

    Each hour's active minutes are stored as a bitmask, which allows partial aggregation.
    """
    minute_of_hour = F.pmod(to_window_index("broker_time", MINUTE), F.lit(60)).cast(
        "int"
    )
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), minute_of_hour)
    metrics = {
        "message_count": F.count("*"),
        "invalid_count": F.count_if(~is_valid()),
        "minutes_heard": F.bit_count(F.bit_or(minute_bit)),
    }
    return (
        readings.groupBy("node_id", to_window_index("broker_time", HOUR))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupBy("node_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def _compute_stability_metrics(runs: DataFrame) -> DataFrame:
    """Compute state change metrics per sensor.

    The sliding-window count is a running total: each change adds 1, then -1 ten minutes later.
    """
    change_flag = F.col("previous_occupied").isNotNull().cast("bigint")
    deltas = F.array(
        F.struct(F.col("first_at").alias("at"), change_flag.alias("step")),
        F.struct(
            shift_timestamp("first_at", FLAPPING_WINDOW).alias("at"),
            (-change_flag).alias("step"),
        ),
    )
    deltas_by_time = (
        runs.withColumn("steady", seconds_between("first_at", "last_at"))
        .select("node_id", "steady", F.inline(deltas))
        .groupBy("node_id", "at")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(F.col("step") > 0).alias("changes"),
            F.max("steady").alias("steady"),
        )
    )
    return (
        slice_sequences(
            deltas_by_time, ["node_id"], ["at"], to_window_index("at", MINUTE)
        )
        .with_running({"recent_changes": running_total(F.col("step"))})
        .rows.groupBy("node_id")
        .agg(
            F.sum("changes").alias("change_count"),
            F.max("recent_changes").alias("peak_changes"),
            F.max("steady").alias("longest_steady_seconds"),
        )
    )


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lane 1 health metrics for every mapped sensor, including those with no readings."""
    mapped_sensors = read_memberships(spark, data_dir).select("node_id").distinct()
    health = compute_sensor_health(read_table(spark, data_dir, "lane1_records"))
    return mapped_sensors.join(health, "node_id", "left").fillna(0)
