"""Sensor-to-zone assignment history and point-in-time zone totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import next_minute
from kerbflow.operators.readings import get_readings_with_sensor_id
from kerbflow.operators.sequences import SLICE_COLUMN, slice_hot_keys
from kerbflow.operators.zones import effective_edits
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships
from kerbflow.workspace import new_run_dir, materialize_as_parquet


def build_assignment_history(members_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per sensor, zone and contiguous interval.

    ``valid_from`` is null for assignments that originate in the zone file. ``valid_to`` is
    exclusive, and null for current assignments.
    """
    intervals_df = _build_edit_intervals(edits)
    first_edit_df = intervals_df.filter("is_first").select(
        "node_id", F.struct("*").alias("first")
    )
    is_same_zone = F.col("zone_id") == F.col("first.zone_id")
    valid_to = F.when(is_same_zone, F.col("first.valid_to")).otherwise(
        F.col("first.valid_from")
    )
    initial_df = members_df.join(first_edit_df, "node_id", "left").select(
        "node_id", "zone_id", valid_to.alias("valid_to")
    )
    # A first edit that confirms a zone file assignment shares its valid_to, so the two are merged.
    valid_from = F.when(F.count("*") == 1, F.min("valid_from"))
    return (
        initial_df.unionByName(
            intervals_df.filter(F.col("zone_id").isNotNull()), allowMissingColumns=True
        )
        .groupBy("node_id", "zone_id", "valid_to")
        .agg(valid_from.alias("valid_from"))
        .select("node_id", "zone_id", "valid_from", "valid_to")
    )


def _build_edit_intervals(edits: DataFrame) -> DataFrame:
    """Return the intervals between each sensor's zone changes, including unassigned intervals."""
    is_first = F.col("previous").isNull()
    is_zone_change = is_first | ~F.col("zone_id").eqNullSafe(F.col("previous.zone_id"))
    return (
        slice_hot_keys([edits], effective_edits, "node_id", ["edited_at"])
        .with_neighbours("zone_id")
        .transform(lambda df: df.filter(is_zone_change))
        .with_neighbours("edited_at")
        .rows.select(
            "node_id",
            "zone_id",
            F.col("edited_at").alias("valid_from"),
            F.col("next.edited_at").alias("valid_to"),
            is_first.alias("is_first"),
        )
    )


def zone_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone assignment history to Parquet and read it back."""
    edits = read_table(spark, data_dir, "zone_map_edits")
    history_df = build_assignment_history(read_memberships(spark, data_dir), edits)
    return materialize_as_parquet(
        history_df, new_run_dir(spark, "zone_assignment_history")
    )


def compute_totals_as_of(
    records: DataFrame, members_df: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute per-minute zone totals, using each sensor's zone as of the reading's arrival.

    Readings and edits are sorted into one timeline per sensor, and the latest edit is
    forward-filled. Unlike a range join, this stays linear for a sensor with many of both.
    """
    order_by = ("at", "partition_no", "record_offset")
    sensor_totals_df = (
        slice_hot_keys([records, edits], _build_timeline, "node_id", order_by)
        .filled_forward("edit")
        .rows.filter(F.col("record_offset").isNotNull())
        .groupBy(
            "node_id", SLICE_COLUMN, next_minute("at").alias("processing_time"), "edit"
        )
        .agg(F.count("*").alias("reading_count"), F.sum("occupied").alias("occupied"))
    )
    initial_df = members_df.toDF("member_id", "member_zone")
    is_unedited = (F.col("node_id") == F.col("member_id")) & F.col("edit").isNull()
    return (
        sensor_totals_df.join(initial_df, is_unedited, "left")
        .withColumn("zone_id", F.coalesce("member_zone", "edit.zone_id"))
        .filter(F.col("zone_id").isNotNull())
        .groupBy("processing_time", "zone_id")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("occupied").alias("zone_occupancy"),
        )
    )


def _build_timeline(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Union readings and edits. Edits have null offsets, so they sort first on timestamp ties."""
    readings_df = get_readings_with_sensor_id(records).select(
        "node_id",
        F.col("broker_time").alias("at"),
        "partition_no",
        "record_offset",
        "occupied",
    )
    edit_events_df = effective_edits(edits).select(
        "node_id", F.col("edited_at").alias("at"), F.struct("zone_id").alias("edit")
    )
    return readings_df.unionByName(edit_events_df, allowMissingColumns=True)


def zone_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute lane 1 zone totals using point-in-time zone assignments."""
    return compute_totals_as_of(
        read_table(spark, data_dir, "lane1_records"),
        read_memberships(spark, data_dir),
        read_table(spark, data_dir, "zone_map_edits"),
    )
