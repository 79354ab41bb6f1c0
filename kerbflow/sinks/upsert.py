"""Upserts into plain Parquet, for clusters without a table format that supports MERGE.

For each key, a table keeps the row with the highest ordering values across all merged batches.
This makes merges commutative and idempotent, so late or duplicate batches are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.ranking import get_latest_per_key
from kerbflow.sinks.batches import CompactingLog, SnapshotTable


class UpsertTable:
    """A table that is fully rewritten on each merge. Suitable when most rows change frequently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
    ) -> None:
        self.key = key
        self.order = order
        self._versions = SnapshotTable(spark, path, schema)

    def merge(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``updates_df``. Streams pass ``batch_id`` so that replayed batches are skipped."""
        combined_df = updates_df.select(*self._versions.schema.names).union(self.read())
        self._versions.write(
            get_latest_per_key(combined_df, self.key, self.order), batch_id
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._versions.newest()


def open_date_partitioned_upsert_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    order: Sequence[str],
    date_column: str,
) -> CompactingLog:
    """Open a date-partitioned upsert table that writes each batch incrementally.

    The key must determine the date. Reads that filter by date benefit from partition pruning.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, [date_column, *key], order)

    return CompactingLog(spark, path, schema, deduplicate, [date_column])
