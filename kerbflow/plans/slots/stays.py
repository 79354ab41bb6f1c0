"""Extract individual parking stays and analyse their durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    seconds_between,
)
from kerbflow.operators.runs import (
    is_arrival,
    compute_sensor_runs,
    build_sensor_sequences,
)
from kerbflow.operators.sequences import running_total, slice_sequences
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships

HORIZONS_MINUTES = (15, 30, 60, 120)


def extract_stays(records: DataFrame) -> DataFrame:
    """Return one row per run of consecutive occupied readings from a sensor.

    Gaps and invalid readings do not end a run. ``ended_at`` is null for an ongoing stay, and
    ``start_seen`` is false if the slot was already occupied at the sensor's first reading.
    """
    runs = compute_sensor_runs(build_sensor_sequences(records)).rows
    return runs.filter(F.col("occupied") == 1).select(
        "node_id",
        # Occupied and free runs alternate, so every second run is a stay.
        floor_div(F.col("run_no") + 1, 2).alias("stay_no"),
        F.col("first_at").alias("started_at"),
        F.col("next_at").alias("ended_at"),
        seconds_between("first_at", "next_at").alias("stay_seconds"),
        "reading_count",
        is_arrival().alias("start_seen"),
    )


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parking stays in lane 1 for both mapped and unmapped sensors."""
    return extract_stays(read_table(spark, data_dir, "lane1_records"))


def compute_survival_curves(
    records: DataFrame,
    memberships: DataFrame,
    horizons: Sequence[int] = HORIZONS_MINUTES,
) -> DataFrame:
    """Compute the Kaplan-Meier estimate ``still_parked`` per zone and horizon in minutes.

    Only stays with an observed start are used. Ongoing stays are right-censored at the sensor's
    last reading. Stays beyond the last horizon all contribute equally, so their durations are
    capped and aggregated before sorting.
    """
    duration_cap = to_micros(max(horizons) * MINUTE) + 1
    duration = F.least(
        micros_between("first_at", F.coalesce("next_at", "last_at")),
        F.lit(duration_cap),
    )
    duration_counts = (
        compute_sensor_runs(build_sensor_sequences(records))
        .rows.filter(is_arrival())
        .groupBy("node_id", duration.alias("length"))
        .agg(F.count("*").alias("stays"), F.count("next_at").alias("ended"))
        .join(memberships, "node_id")
        .groupBy("zone_id", "length")
        .agg(F.sum("stays").alias("stays"), F.sum("ended").alias("ended"))
        .withColumn("longest_first", -F.col("length"))
    )
    slice_index = floor_div(F.col("longest_first"), to_micros(SECOND))
    return (
        slice_sequences(duration_counts, ["zone_id"], ["longest_first"], slice_index)
        .with_running({"at_risk": running_total(F.col("stays"))})
        .rows.groupBy("zone_id")
        .agg(F.array(*map(_survival_curve_point, horizons)).alias("curve"))
        .select("zone_id", F.inline("curve"))
    )


def _survival_curve_point(minutes: int) -> Column:
    exceeds_horizon = F.col("length") > to_micros(minutes * MINUTE)
    survival_factor = F.when(exceeds_horizon, 1.0).otherwise(
        1 - F.col("ended") / F.col("at_risk")
    )
    return F.struct(
        F.lit(minutes).alias("after_minutes"),
        F.sum("stays").alias("stay_count"),
        F.sum(F.when(exceeds_horizon, F.col("stays")).otherwise(0)).alias(
            "longer_count"
        ),
        F.product(survival_factor).alias("still_parked"),
    )


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's probability of a car still being parked at 15, 30, 60 and 120 minutes."""
    records = read_table(spark, data_dir, "lane1_records")
    return compute_survival_curves(records, read_memberships(spark, data_dir))
