"""Analyses of car parks within walking distance of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.levels import has_availability, is_full
from kerbflow.functions.times import DAY, hour_of_day, to_window_index
from kerbflow.operators.reports import with_capacity
from kerbflow.operators.spatial import (
    POSITION_COLUMNS,
    has_position,
    join_within_radius,
)
from kerbflow.sources.tables import read_table, read_hourly_peaks
from kerbflow.workspace import checkpoint_dataframe

WALKING_DISTANCE_M = 1000.0


def find_nearest_available(
    peaks: DataFrame, carparks: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """For each hour a car park was full, count the available ones nearby and find the nearest.

    Car parks are grouped by position before the spatial join, so any number of them registered
    at the same coordinates cost the same as one.
    """
    site_keys = ["hour_start", *POSITION_COLUMNS]
    geolocated = carparks.filter(has_position())
    positions = geolocated.select(*POSITION_COLUMNS).distinct()
    geolocated_peaks = checkpoint_dataframe(
        with_capacity(peaks, geolocated, *POSITION_COLUMNS)
    )
    full_hours = geolocated_peaks.filter(is_full("peak", "capacity")).select(
        "carpark_id", *site_keys
    )
    alternative = F.struct(
        F.col("carpark_id").alias("alternative_id"),
        (F.col("capacity") - F.col("peak")).alias("free_slots"),
    )
    available = (
        geolocated_peaks.filter(has_availability("peak", "capacity"))
        .groupBy(*site_keys)
        .agg(F.count("*").alias("candidates"), F.min(alternative).alias("offer"))
    )
    nearest = (
        join_within_radius(
            full_hours.select(*site_keys).distinct(),
            available,
            positions,
            radius_m,
            ["hour_start"],
        )
        .select("here.*", "there.candidates", "there.offer", "distance_m")
        .groupBy(*site_keys)
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min(F.struct("distance_m", "offer")).alias("best"),
        )
    )
    return full_hours.join(nearest, site_keys, "left").select(
        "carpark_id",
        "hour_start",
        F.coalesce("candidates", F.lit(0)).alias("candidate_count"),
        "best.offer.alternative_id",
        "best.distance_m",
        "best.offer.free_slots",
    )


def overflow_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest available alternative for each hour in which a car park was full."""
    return find_nearest_available(
        read_hourly_peaks(spark, data_dir), read_table(spark, data_dir, "carparks")
    )


def compute_neighbour_correlations(
    peaks: DataFrame,
    carparks: DataFrame,
    radius_m: float = WALKING_DISTANCE_M,
    min_shared_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of each nearby pair's peaks over their shared hours.

    The correlation is null if either series is constant. Pairs are computed once from the register
    and joined to daily arrays of peaks, to avoid shuffling one row per pair and hour.
    """
    geolocated = carparks.filter(has_position()).select("carpark_id", *POSITION_COLUMNS)
    hourly_aggs = [
        F.max(F.when(F.col("hour") == hour, F.col("peak"))) for hour in range(24)
    ]
    peaks_by_day = (
        peaks.withColumn("hour", hour_of_day("hour_start"))
        .groupBy("carpark_id", to_window_index("hour_start", DAY).alias("day"))
        .agg(F.array(*hourly_aggs).alias("peaks"))
    )
    pairs = (
        join_within_radius(geolocated, geolocated, geolocated, radius_m, same=[])
        .filter(F.col("here.carpark_id") < F.col("there.carpark_id"))
        .select("here.carpark_id", "there.carpark_id", "distance_m")
        .toDF("carpark_a", "carpark_b", "distance_m")
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.when(
        has_variance, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    return (
        pairs.join(peaks_by_day.toDF("carpark_a", "day", "peaks"), "carpark_a")
        .join(
            peaks_by_day.toDF("carpark_b", "day", "other_peaks"), ["carpark_b", "day"]
        )
        .select("*", F.posexplode("peaks").alias("hour", "a"))
        .withColumn("b", F.col("other_peaks")[F.col("hour")])
        .dropna(subset=["a", "b"])
        .groupBy("carpark_a", "carpark_b", "distance_m")
        .agg(
            F.count("*").alias("shared_hours"),
            correlation.alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_shared_hours)
    )


def nearby_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand correlation between nearby car parks, to show which could share capacity."""
    carparks = read_table(spark, data_dir, "carparks")
    return compute_neighbour_correlations(read_hourly_peaks(spark, data_dir), carparks)
