"""A persisted zone map table, updated by merging edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.zones import get_latest_edits, filter_sensor_edits
from kerbflow.sinks.batches import SnapshotTable
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import format_zone_lines, read_memberships
from kerbflow.workspace import new_run_dir


class ZoneMapTable:
    """Zone memberships, each with the edit that last set it, if any.

    Deletes are stored as tombstones (rows with a null zone) that supersede older, late-arriving
    edits. Merging is therefore idempotent and independent of order and batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "node_id string, zone_id int, edited_at timestamp, edit_id bigint"
        self._versions = SnapshotTable(spark, path, schema)

    def load(self, members_df: DataFrame) -> None:
        """Initialize the table from zone file memberships. No-op if already initialized."""
        initial_df = members_df.withColumns(
            {
                "edited_at": F.lit(None).cast("timestamp"),
                "edit_id": F.lit(None).cast("bigint"),
            }
        )
        self._versions.write(initial_df, batch_id=0)

    def merge(self, edits_df: DataFrame) -> None:
        """Apply edits. Each sensor's latest edit replaces all of its memberships."""
        snapshot_df = self._versions.newest()
        is_edited = F.col("edit_id").isNotNull()
        latest_edits_df = get_latest_edits(
            snapshot_df.filter(is_edited).unionByName(filter_sensor_edits(edits_df))
        )
        unedited_df = snapshot_df.filter(~is_edited).join(
            latest_edits_df, "node_id", "left_anti"
        )
        self._versions.write(unedited_df.unionByName(latest_edits_df))

    def read(self) -> DataFrame:
        """Return current memberships. ``edit_id`` is null for unedited rows from the zone file."""
        active_df = self._versions.newest().filter(F.col("zone_id").isNotNull())
        return active_df.select("node_id", "zone_id", "edit_id")

    def export(self, path: str) -> None:
        """Write the map as a new zone file for the feeds, which read empty ids as null."""
        format_zone_lines(self.read()).write.text(path)


def zone_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone map, merge all edits, then export and return the result."""
    run_dir = new_run_dir(spark, "zone_map_merge")
    zone_map = ZoneMapTable(spark, f"{run_dir}/map")
    zone_map.load(read_memberships(spark, data_dir))
    zone_map.merge(read_table(spark, data_dir, "zone_map_edits"))
    zone_map.export(f"{run_dir}/zones.csv")
    return zone_map.read()
