"""Measure load skew across broker partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.fields import decode_utf8
from kerbflow.functions.times import HOUR, floor_timestamp
from kerbflow.sources.tables import read_lanes


def compute_partition_loads(records: DataFrame) -> DataFrame:
    """Compute each partition's share of records and its top gateway, per ``lane`` and hour.

    A partition is served by a single broker, so the hottest partition is the first to lag.
    Ties between gateways are broken by name, ascending. Records with a null gateway count
    towards the totals but are excluded when choosing the top gateway.
    """
    group_keys = ("lane", "hour_start", "partition_no")
    sort_key = F.struct((-F.col("records")).alias("negated_records"), "gateway")
    top_gateway = F.min(F.when(F.col("gateway").isNotNull(), sort_key))
    lane_record_count = F.sum("record_count").over(
        Window.partitionBy("lane", "hour_start")
    )
    return (
        records.withColumn("hour_start", floor_timestamp("broker_time", HOUR))
        .groupBy(*group_keys, decode_utf8(F.col("record_key")).alias("gateway"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("record_value")).alias("bytes"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("record_count"),
            F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
            top_gateway["gateway"].alias("top_gateway"),
            F.zeroifnull(-top_gateway["negated_records"]).alias("top_gateway_records"),
        )
        .withColumn("lane_share", F.col("record_count") / lane_record_count)
    )


def broker_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load and top gateway for each partition of the three lanes."""
    return compute_partition_loads(read_lanes(spark, data_dir))
