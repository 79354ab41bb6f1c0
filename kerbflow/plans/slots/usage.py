"""Zone and slot usage metrics: turnover, utilisation, refill times and busiest slots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    window_index_to_start,
    shift_timestamp,
    to_window_index,
    floor_timestamp,
)
from kerbflow.operators.readings import READING_TTL
from kerbflow.operators.runs import (
    is_arrival,
    is_departure,
    compute_sensor_runs,
    build_sensor_sequences,
)
from kerbflow.operators.zones import count_zone_members
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships
from kerbflow.workspace import checkpoint_dataframe


def _explode_by_hour(runs: DataFrame, end: str) -> DataFrame:
    """Explode each run into one row per ``hour_start``, covering ``first_at`` to ``end``."""
    hours = F.sequence(to_window_index("first_at", HOUR), to_window_index(end, HOUR))
    exploded = runs.withColumn("hour_no", F.explode(hours))
    return exploded.withColumn(
        "hour_start", window_index_to_start(F.col("hour_no"), HOUR)
    )


def _sum_by_zone_hour(
    df: DataFrame, memberships: DataFrame, **metrics: Column
) -> DataFrame:
    """Sum ``metrics`` per zone and hour, pre-aggregating by sensor to avoid join skew."""
    return (
        df.groupBy("node_id", "hour_start")
        .agg(
            *[
                F.sum(metric.cast("bigint")).alias(name)
                for name, metric in metrics.items()
            ]
        )
        .join(memberships, "node_id")
        .groupBy("zone_id", "hour_start")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def compute_hourly_turnover(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute arrivals, departures and arrivals per slot for each zone-hour with valid readings."""
    # Splitting runs at gaps over an hour ensures a run has a reading in every hour it spans.
    runs = compute_sensor_runs(build_sensor_sequences(records), longest_pause=HOUR).rows
    starts_in_hour = F.col("first_at") >= F.col("hour_start")
    counts = _sum_by_zone_hour(
        _explode_by_hour(runs, "last_at"),
        memberships,
        arrivals=starts_in_hour & is_arrival(),
        departures=starts_in_hour & is_departure(),
    )
    with_member_count = counts.join(count_zone_members(memberships), "zone_id")
    return with_member_count.withColumn(
        "turnover", F.col("arrivals") / F.col("member_count")
    )


def zone_turnover_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly slot turnover per zone for lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return compute_hourly_turnover(records, read_memberships(spark, data_dir))


def compute_hourly_utilisation(
    records: DataFrame, memberships: DataFrame, ttl: timedelta = READING_TTL
) -> DataFrame:
    """Compute the slot time with a known state and the fraction occupied, per zone and hour.

    A reading is valid until the sensor's next reading, or for at most ``ttl``. Time weighting
    keeps high-frequency sensors from dominating.
    """
    runs = compute_sensor_runs(build_sensor_sequences(records), longest_pause=ttl).rows
    intervals = runs.withColumn(
        "held_until", F.least("next_at", shift_timestamp("last_at", ttl))
    )
    overlap_micros = micros_between(
        F.greatest("first_at", "hour_start"),
        F.least("held_until", shift_timestamp("hour_start", HOUR)),
    )
    hourly_totals = _sum_by_zone_hour(
        _explode_by_hour(intervals, "held_until").filter(overlap_micros > 0),
        memberships,
        known=overlap_micros,
        taken=overlap_micros * F.col("occupied"),
    )
    return hourly_totals.select(
        "zone_id",
        "hour_start",
        (F.col("known") / to_micros(SECOND)).alias("known_seconds"),
        (F.col("taken") / to_micros(SECOND)).alias("taken_seconds"),
        (F.col("taken") / F.col("known")).alias("utilisation"),
    )


def zone_utilisation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly time-weighted utilisation per zone for lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return compute_hourly_utilisation(records, read_memberships(spark, data_dir))


def compute_hourly_refills(
    records: DataFrame,
    memberships: DataFrame,
    quick_threshold: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count reoccupied slots and measure their vacancy time, per zone and hour of departure.

    In a zone that is always full, demand may just match capacity or far exceed it. The time a
    slot stays vacant distinguishes the two cases.
    """
    wait_micros = micros_between("first_at", "next_at")
    departures = compute_sensor_runs(build_sensor_sequences(records)).rows.filter(
        is_departure()
    )
    hourly_totals = _sum_by_zone_hour(
        departures.withColumn("hour_start", floor_timestamp("first_at", HOUR)),
        memberships,
        departures=F.lit(1),
        refills=wait_micros.isNotNull(),
        quick_refills=(wait_micros <= to_micros(quick_threshold)).eqNullSafe(True),
        waited=wait_micros,
    )
    mean_wait_seconds = F.try_divide("waited", "refills") / to_micros(SECOND)
    return hourly_totals.withColumn("mean_wait_seconds", mean_wait_seconds).drop(
        "waited"
    )


def zone_refill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly vacated slots are reoccupied, per zone and hour, for lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return compute_hourly_refills(records, read_memberships(spark, data_dir))


def find_busiest_slots(
    records: DataFrame, memberships: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` slots in each zone by arrivals, breaking ties by lowest ``node_id``.

    Zone totals are aggregated separately so that the window is used only for ranking, which lets
    Spark apply the per-zone limit before the shuffle.
    """
    slot_arrivals = checkpoint_dataframe(
        compute_sensor_runs(build_sensor_sequences(records))
        .rows.filter(is_arrival())
        .groupBy("node_id")
        .agg(F.count("*").alias("arrivals"))
        .join(memberships, "node_id")
    )
    zone_arrivals = slot_arrivals.groupBy("zone_id").agg(
        F.sum("arrivals").alias("zone_arrivals")
    )
    rank_window = Window.partitionBy("zone_id").orderBy(F.desc("arrivals"), "node_id")
    return (
        slot_arrivals.withColumn("slot_rank", F.row_number().over(rank_window))
        .filter(F.col("slot_rank") <= top_n)
        .join(zone_arrivals, "zone_id")
        .withColumn("arrival_share", F.col("arrivals") / F.col("zone_arrivals"))
        .select("zone_id", "slot_rank", "node_id", "arrivals", "arrival_share")
    )


def busiest_slots_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three slots with the most arrivals in each zone across all of lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return find_busiest_slots(records, read_memberships(spark, data_dir))
