"""Zone map memberships and the edits that change them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ranking import get_latest_per_key

EDIT_ORDER = ("edited_at", "edit_id")


def get_memberships(entries: DataFrame) -> DataFrame:
    """Return the distinct (sensor, zone) pairs in the zone map where neither value is null."""
    return entries.select("node_id", "zone_id").dropna().distinct()


def count_zone_members(memberships: DataFrame) -> DataFrame:
    """Return the ``member_count`` of each zone."""
    return memberships.groupBy("zone_id").agg(F.count("*").alias("member_count"))


def filter_sensor_edits(edits: DataFrame) -> DataFrame:
    """Keep edits with a sensor ID. Each assigns a single zone, or unassigns it if the zone is null."""
    return edits.filter(F.col("node_id").isNotNull()).select(
        "node_id", "zone_id", *EDIT_ORDER
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each sensor, which determines its final zone."""
    return get_latest_per_key(filter_sensor_edits(edits), ["node_id"], EDIT_ORDER)


def effective_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by sensor and timestamp, keeping the highest ``edit_id``."""
    return get_latest_per_key(
        filter_sensor_edits(edits), ["node_id", "edited_at"], ["edit_id"]
    )


def apply_zone_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``edits`` to the zone map. Entries of unedited sensors are kept as is, even if invalid."""
    latest_edits = get_latest_edits(edits).select("node_id", "zone_id")
    unedited_entries = entries.join(latest_edits, "node_id", "left_anti")
    return unedited_entries.unionByName(
        latest_edits.filter(F.col("zone_id").isNotNull())
    )
