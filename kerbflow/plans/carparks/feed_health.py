"""Data quality metrics for each car park's feed and its entry in the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, to_window_index
from kerbflow.operators.reports import REPORT_KEY, complete_reports
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sources.tables import read_table

_COUNT_COLUMNS = ("report_count", "repeat_count", "corrected_count")


def build_feed_profiles(reports: DataFrame, carparks: DataFrame) -> DataFrame:
    """Return one row of feed metrics per car park that is registered or has a complete report.

    ``repeat_count`` counts reports after the first per timestamp, ``corrected_count`` timestamps
    with conflicting reports, and ``hours_missing`` empty hours between the first and last report.
    A high ``hours_over_capacity`` suggests double counting or an outdated register.
    """
    registered_carparks = carparks.select(
        "carpark_id", "capacity", F.lit(True).alias("is_registered")
    )
    hours_covered = F.count("hour_no")
    status = (
        F.when(F.count("is_registered") == 0, "unregistered")
        .when(hours_covered == 0, "never_reported")
        .otherwise("reporting")
    )
    return (
        _compute_hourly_counts(reports)
        .join(registered_carparks, "carpark_id", "full")
        .groupBy("carpark_id")
        .agg(
            status.alias("status"),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
            hours_covered.alias("hours_covered"),
            F.zeroifnull(F.max("hour_no") - F.min("hour_no") + 1 - hours_covered).alias(
                "hours_missing"
            ),
            F.count_if(F.col("peak") > F.col("capacity")).alias("hours_over_capacity"),
            F.max("last_report").alias("last_report"),
        )
    )


def _compute_hourly_counts(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min("occupancy") != F.max("occupancy")).alias("is_corrected"),
            F.max_by("occupancy", F.struct(*ARRIVAL_ORDER)).alias("occupancy"),
        )
        .groupBy("carpark_id", to_window_index("report_time", HOUR).alias("hour_no"))
        .agg(
            F.sum("copies").alias("report_count"),
            F.sum(F.col("copies") - 1).alias("repeat_count"),
            F.count_if("is_corrected").alias("corrected_count"),
            F.max("occupancy").alias("peak"),
            F.max("report_time").alias("last_report"),
        )
    )


def carpark_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, duplicates and corrections per car park feed, checked against the register."""
    reports = complete_reports(read_table(spark, data_dir, "feed_records"))
    return build_feed_profiles(reports, read_table(spark, data_dir, "carparks"))
