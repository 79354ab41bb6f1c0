"""Approximate traffic metrics from bounded-size sketches, for when exact counts cost too much."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, seconds_between, floor_timestamp
from kerbflow.operators.readings import get_readings_with_sensor_id, timed_readings
from kerbflow.sources.tables import read_table
from kerbflow.workspace import new_run_dir, materialize_as_parquet

# 2^14 registers: 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the count error is below 0.2% of all readings.
_MAX_ITEMS_TRACKED = 1_500
# Midpoint between the acceptable 1% share and the 2% share that must be detected.
_HEAVY_HITTER_THRESHOLD = 0.015


def build_quarter_hour_sketches(records: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog ``sketch`` of sensor IDs per quarter hour."""
    # Hash IDs first: the sketch ignores empty strings, but an empty string is a valid ID.
    sketch = F.hll_sketch_agg(F.xxhash64("node_id"), _HLL_LG_CONFIG_K)
    return (
        get_readings_with_sensor_id(records)
        .groupBy(floor_timestamp("broker_time", HOUR / 4).alias("quarter_start"))
        .agg(F.count("*").alias("reading_count"), sketch.alias("sketch"))
    )


def estimate_distinct_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per quarter hour, per hour and overall by merging the sketches."""
    quarter = F.col("quarter_start")
    hour = F.col("hour_start")
    grain = (
        F.when(quarter.isNotNull(), "quarter")
        .when(hour.isNotNull(), "hour")
        .otherwise("all")
    )
    return (
        sketches.withColumn("hour_start", floor_timestamp(quarter, HOUR))
        .rollup("hour_start", "quarter_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensor_estimate"),
        )
        .select(
            grain.alias("span_kind"),
            F.coalesce(quarter, hour).alias("span_start"),
            "reading_count",
            "sensor_estimate",
        )
    )


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarter-hour sketches for lane 1 and use them to estimate active sensor counts."""
    sketches = build_quarter_hour_sketches(read_table(spark, data_dir, "lane1_records"))
    return estimate_distinct_sensors(
        materialize_as_parquet(sketches, new_run_dir(spark, "active_sensors_approx"))
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the hourly p50, p90 and p99 of the delay from event time to broker time."""
    percentiles = (50, 90, 99)
    delay = seconds_between("event_time", "broker_time")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        timed_readings(records)
        .groupBy(floor_timestamp("broker_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly median and tail delivery latency for lane 1."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "lane1_records"))


def find_heavy_hitter_sensors(records: DataFrame) -> DataFrame:
    """Find hourly heavy hitters: every sensor with at least 2% of readings, and none below 1%.

    The frequent-items sketch uses a fixed number of counters. The requested top-k is at least
    the number of sensors that can reach the threshold, so none is missed.
    """
    top_sensors = F.call_function(
        "approx_top_k",
        F.col("node_id"),
        F.lit(int(2 / _HEAVY_HITTER_THRESHOLD)),
        F.lit(_MAX_ITEMS_TRACKED),
    )
    return (
        get_readings_with_sensor_id(records)
        .groupBy(floor_timestamp("broker_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("hour_readings"), top_sensors.alias("frequent"))
        .select("*", F.inline("frequent").alias("node_id", "count_estimate"))
        .filter(
            F.col("count_estimate") >= _HEAVY_HITTER_THRESHOLD * F.col("hour_readings")
        )
        .select("hour_start", "node_id", "hour_readings", "count_estimate")
    )


def chatty_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy-hitter sensors that inflate lane 1 totals."""
    return find_heavy_hitter_sensors(read_table(spark, data_dir, "lane1_records"))
