"""Detect gateway outages and the zones whose totals were undercounted as a result."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import to_micros, micros_between, to_window_index
from kerbflow.operators.readings import (
    MAX_GATEWAY_GAP,
    decode_readings,
    get_readings_with_sensor_id,
)
from kerbflow.operators.zones import count_zone_members
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships


def find_gateway_outages(
    records: DataFrame, longest_pause: timedelta = MAX_GATEWAY_GAP
) -> DataFrame:
    """Find gateway gaps longer than ``longest_pause``, from ``last_heard`` to ``heard_again``.

    An ongoing outage has a null ``heard_again`` and is measured up to the latest record overall.
    Records are first aggregated into time buckets too short to contain an outage, so a gateway's
    row count is bounded by the time range, regardless of volume. Payloads are not parsed.
    """
    gateway_window = Window.partitionBy("gateway").orderBy("span")
    gap_end = F.coalesce("heard_again", records.agg(F.max("broker_time")).scalar())
    return (
        decode_readings(records)
        .filter(F.col("gateway").isNotNull())
        .groupBy("gateway", to_window_index("broker_time", longest_pause).alias("span"))
        .agg(
            F.min("broker_time").alias("first_heard"),
            F.max("broker_time").alias("last_heard"),
        )
        .select(
            "gateway",
            "last_heard",
            F.lead("first_heard").over(gateway_window).alias("heard_again"),
        )
        .filter(micros_between("last_heard", gap_end) > to_micros(longest_pause))
    )


def find_affected_zones(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per outage and affected zone, counting the slots served by that gateway.

    A sensor counts as served by every gateway that has ever forwarded one of its messages.
    """
    gateway_coverage = (
        get_readings_with_sensor_id(records)
        .select("gateway", "node_id")
        .distinct()
        .join(memberships, "node_id")
        .groupBy("gateway", "zone_id")
        .agg(F.count("*").alias("dark_slots"))
        .join(count_zone_members(memberships), "zone_id")
        .withColumn("dark_share", F.col("dark_slots") / F.col("member_count"))
    )
    return (
        find_gateway_outages(records)
        .join(gateway_coverage, "gateway")
        .select(
            "gateway",
            "last_heard",
            "heard_again",
            "zone_id",
            "dark_slots",
            "dark_share",
        )
    )


def gateway_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zones whose occupancy was undercounted during each gateway outage in lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return find_affected_zones(records, read_memberships(spark, data_dir))
