"""Per-minute counts of free, occupied and unknown slots in each zone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import MINUTE, window_index_to_start, to_window_index
from kerbflow.operators.readings import READING_TTL, get_last_occupancy_per_minute
from kerbflow.operators.zones import count_zone_members
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships


def count_slots_by_state(
    records: DataFrame, memberships: DataFrame, ttl: timedelta = READING_TTL
) -> DataFrame:
    """Count each zone's slots by state at the end of every minute that has any record.

    Unlike the published totals, this counts each slot once, using its latest valid reading.
    Readings are forward-filled over missing messages for up to ``ttl``, in whole minutes.
    """
    next_minute = F.lead("minute_no").over(
        Window.partitionBy("node_id").orderBy("minute_no")
    )
    known_counts = (
        get_last_occupancy_per_minute(records)
        .withColumn(
            "last_minute", F.least(F.col("minute_no") + ttl // MINUTE, next_minute) - 1
        )
        .join(memberships, "node_id")
        .withColumn("minute_no", F.explode(F.sequence("minute_no", "last_minute")))
        .groupBy("zone_id", "minute_no")
        .agg(F.count("*").alias("known"), F.sum("occupied").alias("taken"))
    )
    # The set holds one value per minute covered, regardless of record count: 4 MB per year.
    minutes = records.agg(
        F.collect_set(to_window_index("broker_time", MINUTE))
    ).scalar()
    # Repartition explicitly, or Spark would put the few zone rows in one task before the explode.
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    return (
        count_zone_members(memberships)
        .repartition(num_partitions, "zone_id")
        .withColumn("minutes", minutes)
        .select("zone_id", "member_count", F.explode("minutes").alias("minute_no"))
        .join(known_counts, ["zone_id", "minute_no"], "left")
        .fillna(0)
        .select(
            window_index_to_start(F.col("minute_no") + 1, MINUTE).alias(
                "processing_time"
            ),
            "zone_id",
            F.col("taken").alias("taken_slots"),
            (F.col("known") - F.col("taken")).alias("free_slots"),
            (F.col("member_count") - F.col("known")).alias("unknown_slots"),
        )
    )


def zone_free_slots_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free, occupied and unknown slot counts per zone and processing time for lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return count_slots_by_state(records, read_memberships(spark, data_dir))
