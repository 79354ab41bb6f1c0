"""Read and write the sensor-to-zone map, a headerless CSV file of ``nodeID,zoneID`` lines.

Each non-blank line produces one *entry*. An empty ID or an unparseable zone becomes null,
extra fields are ignored, and malformed lines never fail a job.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import files
from kerbflow.functions.fields import evaluate_once
from kerbflow.operators.lookup import fits_broadcast
from kerbflow.operators.zones import get_memberships
from kerbflow.schemas import ZONE_ENTRY_SCHEMA
from kerbflow.sources.tables import read_table
from kerbflow.workspace import new_run_dir

ZoneMapTransform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)

# The CSV parser fails on lines with too many fields, so pass it only the first two. A quoted field
# ends at the first comma after its closing quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,]*+'
_FIRST_TWO_FIELDS_PATTERN = f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?"

# Preserve whitespace in IDs, and treat backslashes as literal characters.
_CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (``node_id``, ``zone_id``) entries from a zone file or a directory of part files."""
    return parse_zone_lines(spark.read.text(path).toDF("csv_line"))


class WatchedZoneFile:
    """A zone file that may be replaced while a running stream joins its ``entries``.

    A stream-static join rereads its static side in each batch, but the file listing and join
    strategy are fixed at query start. ``map_side`` transforms the entries into that static side,
    and ``is_broadcast`` indicates whether it is small enough to broadcast. Jobs that replan each
    batch omit ``map_side``.
    """

    def __init__(
        self, spark: SparkSession, path: str, map_side: ZoneMapTransform | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._map_side = map_side
        self._fingerprint = files.get_path_fingerprint(spark, path)
        self.entries = read_zone_file(spark, path)
        self.is_broadcast = self._fits(self.entries)

    def keep_up(
        self,
        query: StreamingQuery,
        start_again: Callable[[], StreamingQuery] | None = None,
    ) -> StreamingQuery:
        """Refresh the zone file for the next batch if it has changed, and return the current query.

        If the query broadcasts the map and the new map is too large to broadcast, the query is
        stopped and ``start_again`` restarts it with a new plan. Otherwise it is returned as is.
        """
        fingerprint = files.get_path_fingerprint(self.spark, self.path)
        if not query.isActive or not fingerprint or fingerprint == self._fingerprint:
            return query
        self._fingerprint = fingerprint
        needs_restart = self.is_broadcast and not self._fits(
            read_zone_file(self.spark, self.path)
        )
        if needs_restart:
            self.is_broadcast = False
            _log.info(
                "The new zone map is too large to broadcast. Resuming with a shuffle join."
            )
            query.stop()
        self._list_files_again()
        return start_again() if needs_restart else query

    def _fits(self, entries: DataFrame) -> bool:
        return self._map_side is not None and fits_broadcast(self._map_side(entries))

    def _list_files_again(self) -> None:
        view_name = f"zone_file_{uuid.uuid4().hex}"
        self.entries.createTempView(view_name)
        try:
            self.spark.catalog.refreshTable(view_name)
        finally:
            self.spark.catalog.dropTempView(view_name)


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``csv_line`` column into zone entries, skipping blank lines."""
    fields = F.regexp_extract("csv_line", _FIRST_TWO_FIELDS_PATTERN, 0)
    entry = evaluate_once(F.from_csv(fields, ZONE_ENTRY_SCHEMA, _CSV_OPTIONS))
    return (
        lines.filter(F.trim("csv_line") != "")
        .select(entry.alias("entry"))
        .select("entry.*")
    )


def format_zone_lines(entries: DataFrame) -> DataFrame:
    """Format zone entries as CSV lines for ``write.text``."""
    return entries.select(
        F.to_csv(F.struct("node_id", "zone_id"), _CSV_OPTIONS).alias("csv_line")
    )


def read_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone map entries from a data directory."""
    return parse_zone_lines(read_table(spark, data_dir, "zone_map_lines"))


def read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone memberships from a data directory."""
    return get_memberships(read_zone_entries(spark, data_dir))


def export_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Write a data directory's raw zone map lines to a new zone file and return its path."""
    path = new_run_dir(spark, "zone_file")
    read_table(spark, data_dir, "zone_map_lines").write.text(path)
    return path
