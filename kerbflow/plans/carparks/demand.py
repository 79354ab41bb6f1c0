"""Car park demand: daily rollups, weekly profiles and periods of full occupancy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.levels import is_full
from kerbflow.functions.times import (
    HOUR,
    hour_of_day,
    iso_weekday,
    shift_timestamp,
    to_window_index,
    utc_date,
)
from kerbflow.operators.reports import with_capacity
from kerbflow.sources.tables import read_table, read_hourly_peaks


def compute_daily_rollup(peaks: DataFrame, carparks: DataFrame) -> DataFrame:
    """Compute daily utilisation and peak demand per car park, per district and overall.

    Hourly demand is the sum of the group's peaks in that hour; ``peak_hour`` is the earliest hour
    with the day's highest demand. Car parks with a null district are grouped as one district.
    """
    grouping_sets = {
        "carpark": ["hour_start", "district", "carpark_id"],
        "district": ["hour_start", "district"],
        "all": ["hour_start"],
    }
    group_level = F.lit(list(grouping_sets))[
        F.grouping("district") + F.grouping("carpark_id")
    ]
    busiest_hour = F.min(
        F.struct((-F.col("demand")).alias("negated_demand"), "hour_start")
    )
    return (
        with_capacity(peaks, carparks, "district")
        .groupingSets(list(grouping_sets.values()), *grouping_sets["carpark"])
        .agg(
            group_level.alias("group_level"),
            F.count("*").alias("peaks"),
            F.sum("peak").alias("demand"),
            F.sum("capacity").alias("capacity"),
        )
        .withColumn("report_date", utc_date("hour_start"))
        .groupBy("group_level", "report_date", "district", "carpark_id")
        .agg(
            F.sum("peaks").alias("carpark_hours"),
            (F.sum("demand") / F.sum("capacity")).alias("utilisation"),
            F.max("demand").alias("peak_demand"),
            busiest_hour["hour_start"].alias("peak_hour"),
        )
    )


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily occupancy report from the long-term store."""
    return compute_daily_rollup(
        read_hourly_peaks(spark, data_dir), read_table(spark, data_dir, "carparks")
    )


def build_weekly_profiles(peaks: DataFrame, carparks: DataFrame) -> DataFrame:
    """Compute mean fill, median peak and share of weeks full, per car park and UTC hour of week."""
    return (
        with_capacity(peaks, carparks)
        .groupBy(
            "carpark_id",
            iso_weekday("hour_start").alias("iso_weekday"),
            hour_of_day("hour_start").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("week_count"),
            (F.sum("peak") / F.sum("capacity")).alias("mean_fill"),
            F.median("peak").alias("median_peak"),
            F.avg(is_full("peak", "capacity").cast("int")).alias("full_share"),
        )
    )


def carpark_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each car park's typical occupancy for each hour of the week."""
    return build_weekly_profiles(
        read_hourly_peaks(spark, data_dir), read_table(spark, data_dir, "carparks")
    )


def find_full_episodes(peaks: DataFrame, carparks: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive hours in which a car park was full.

    A missing hourly peak also ends a run, in which case ``end_seen`` is false.
    """
    carpark_window = Window.partitionBy("carpark_id").orderBy("hour_start")
    hour_end = shift_timestamp("hour_start", HOUR)
    # Gaps and islands: hour index minus row number is constant across consecutive hours.
    episode_id = to_window_index("hour_start", HOUR) - F.row_number().over(
        carpark_window
    )
    return (
        with_capacity(peaks, carparks)
        .withColumn(
            "is_followed",
            F.lead("hour_start").over(carpark_window).eqNullSafe(hour_end),
        )
        .filter(is_full("peak", "capacity"))
        .withColumn("episode", episode_id)
        .groupBy("carpark_id", "episode")
        .agg(
            F.min("hour_start").alias("started_at"),
            F.max(hour_end).alias("ended_at"),
            F.count("*").alias("hour_count"),
            F.max("peak").alias("top_occupancy"),
            F.every("is_followed").alias("end_seen"),
        )
        .drop("episode")
    )


def carpark_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the continuous periods in which a car park was at least 90% full."""
    return find_full_episodes(
        read_hourly_peaks(spark, data_dir), read_table(spark, data_dir, "carparks")
    )
