"""Data quality checks for the zone map: consistency, sensor coverage and reconciliation."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.lookup import lookup_join_preaggregated
from kerbflow.operators.readings import get_readings_with_sensor_id
from kerbflow.operators.totals import get_readings_with_processing_time
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import (
    read_zone_file,
    read_zone_entries,
    read_memberships,
    export_zone_file,
)


def zone_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone file as the feeds do: one typed row per line, with invalid fields as null."""
    return read_zone_file(spark, export_zone_file(spark, data_dir))


def find_mismapped_sensors(entries_df: DataFrame) -> DataFrame:
    """Find sensor ids that are listed more than once, have no zone, or are null or space-padded."""
    node_id = F.col("node_id")
    zone_id = F.col("zone_id")
    is_padded = (node_id.startswith(" ") | node_id.endswith(" ")).eqNullSafe(True)
    return (
        entries_df.groupBy("node_id", "zone_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("node_id")
        .agg(
            F.sum("copies").alias("entry_count"),
            F.count(zone_id).alias("zone_count"),
            F.sum(F.when(zone_id.isNull(), F.col("copies")).otherwise(0)).alias(
                "no_zone_count"
            ),
            F.sum(F.col("copies") - 1).alias("repeat_count"),
        )
        .withColumn("padded", is_padded)
        .filter("node_id IS NULL OR entry_count > 1 OR no_zone_count > 0 OR padded")
    )


def zone_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the zone file. A valid file returns no rows."""
    return find_mismapped_sensors(read_zone_entries(spark, data_dir))


def find_coverage_gaps(records_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Find sensors that appear in the readings or the zone map, but not both.

    ``likely_match`` flags a possible typo: an id from the other dataset that differs only in
    leading or trailing spaces and ASCII letter case.
    """
    readings_df = get_readings_with_sensor_id(records_df).select(
        "node_id", "broker_time"
    )
    sensors_df = (
        readings_df.unionByName(members_df, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            F.count("broker_time").alias("message_count"),
            F.max("broker_time").alias("last_heard"),
            (F.count("zone_id") > 0).alias("is_mapped"),
        )
    )
    is_reporting = F.col("message_count") > 0
    is_mapped = F.col("is_mapped")
    normalized_id = F.translate(
        F.trim("node_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    id_window = Window.partitionBy(normalized_id)
    min_mapped_id, min_reporting_id = (
        F.min(F.when(condition, F.col("node_id"))).over(id_window)
        for condition in (is_mapped, is_reporting)
    )
    return (
        sensors_df.withColumn(
            "likely_match",
            F.when(is_reporting, min_mapped_id).otherwise(min_reporting_id),
        )
        .filter(is_reporting != is_mapped)
        .withColumn("status", F.when(is_reporting, "unmapped").otherwise("never_heard"))
        .select("node_id", "status", "message_count", "last_heard", "likely_match")
    )


def sensor_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped lane 1 sensors and mapped sensors with no readings."""
    records_df = read_table(spark, data_dir, "lane1_records")
    return find_coverage_gaps(records_df, read_memberships(spark, data_dir))


def reconcile_totals(records_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Reconcile each minute as ``zones_total = carpark_total - unmapped_total + double_counted``."""
    occupied = F.coalesce(F.col("occupied").cast("bigint"), F.lit(0)).alias("occupied")
    readings_df = get_readings_with_processing_time(records_df).select(
        "node_id", "processing_time", occupied
    )
    entry_counts_df = entries_df.groupBy("node_id").agg(F.count("*").alias("listed"))
    entry_count = F.coalesce("listed", F.lit(0))
    weights = {
        "carpark_total": F.lit(1),
        "zones_total": entry_count,
        "unmapped_total": (entry_count == 0).cast("int"),
        "double_counted": F.greatest(entry_count - 1, F.lit(0)),
    }
    return (
        lookup_join_preaggregated(
            readings_df, entry_counts_df, "node_id", ["occupied"], how="left"
        )
        .groupBy("processing_time")
        .agg(
            *[
                F.sum(F.col("occupied") * weight).alias(name)
                for name, weight in weights.items()
            ]
        )
    )


def zone_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lane 1 zone totals against the car park total for each minute."""
    records_df = read_table(spark, data_dir, "lane1_records")
    return reconcile_totals(records_df, read_zone_entries(spark, data_dir))
