"""Parquet tables with idempotent batch writes: each batch id is committed at most once."""

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow import files
from kerbflow.operators.ranking import get_latest_per_key

# Retention period for superseded directories, in batches.
DEFAULT_GRACE = 10

# Lets Spark compute counts from Parquet footers, which requires the DataSource V2 reader.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_BATCH_ID_COLUMN = "batch_id"
_WRITTEN_IN_COLUMN = "written_in"
_SUCCESS_MARKER = "_SUCCESS"
_FROM_BATCH_SEPARATOR = "-from-"
# Number of same-tier directories that a CompactingLog compacts into one.
_FAN_IN = 8


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class _BatchFolders:
    """Base class for tables stored as ``<path>/batch_id=<n>/attempt=<name>`` directories.

    Spark replays a batch through ``foreachBatch`` after a failure. An attempt is committed only
    once it has a ``_SUCCESS`` marker, and committed batches are skipped on retry. Nothing is
    overwritten, so a crash at any point leaves earlier batches intact. Concurrent writers are
    not supported.

    A superseded directory is retained for ``grace`` more batches so in-flight reads can finish.
    It is then deleted, but only if this instance wrote it. Output from earlier runs is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        grace: int = DEFAULT_GRACE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.partition_by = partition_by
        self.grace = grace
        self._own: dict[int, str] = {}
        self._replaced: deque[list[str]] = deque()

    def committed(self, batch_id: int | str = "*") -> dict[int, str]:
        """Return committed directories by batch id, oldest first, optionally for a single batch."""
        markers = files.glob_paths(
            self.spark, f"{self._batch_folder(batch_id)}/*/{_SUCCESS_MARKER}"
        )
        paths = [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
        batch_ids = [
            int(re.findall(rf"/{_BATCH_ID_COLUMN}=(\d+)/", path)[-1]) for path in paths
        ]
        return dict(sorted(zip(batch_ids, paths, strict=True)))

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch unless it is already committed. ``batch_id`` defaults to the next id."""
        if batch_id is None:
            self._store(df, max(self.committed(), default=-1) + 1)
        elif not self.committed(batch_id):
            self._store(df, batch_id)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = self._batch_folder(batch_id)
        is_first_attempt = not files.glob_paths(self.spark, batch_dir)
        attempt_dir = f"{batch_dir}/attempt={self._attempt_name(batch_id)}"
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(attempt_dir)
        self._own[batch_id] = batch_dir if is_first_attempt else attempt_dir

    def _attempt_name(self, batch_id: int) -> str:
        return f"a{uuid.uuid4().hex[:12]}"

    def _retire(self, batch_ids: Iterable[int]) -> None:
        """Mark batches as superseded and delete expired directories written by this instance."""
        self._replaced.append(
            [self._own.pop(batch_id) for batch_id in self._own.keys() & batch_ids]
        )
        if len(self._replaced) > self.grace:
            for path in self._replaced.popleft():
                files.delete_directory(self.spark, path)

    def _batch_folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{_BATCH_ID_COLUMN}={batch_id}"

    def _read(self, directories: Iterable[str]) -> DataFrame:
        paths = list(directories)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


class BatchLog(_BatchFolders):
    """A table to which each batch appends its rows."""

    def rows(self, batch_id: int | str = "*") -> DataFrame:
        """Read all committed batches, or only the given one."""
        return self._read(self.committed(batch_id).values())

    def split_after(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: batches up to and including ``batch_id``, and later batches."""
        batches = self.committed().items()
        earlier_df = self._read(
            path for committed_id, path in batches if committed_id <= batch_id
        )
        return earlier_df, self._read(
            path for committed_id, path in batches if committed_id > batch_id
        )

    def partitions(self, batch_id: int | str = "*") -> list[str]:
        """List the partition directories of one or all committed batches. Each is non-empty."""
        attempt_dirs = self.committed(batch_id).values()
        return [
            path
            for attempt_dir in attempt_dirs
            for path in self._partitions_of(attempt_dir)
        ]

    def rows_in(self, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the given partition directories."""
        return self._read(partition_dirs)

    def row_counts(
        self, partition_dirs: Sequence[str], spark: SparkSession
    ) -> DataFrame:
        """Return the partition values and row ``count`` of each given directory.

        No rows are scanned if ``spark`` is configured with ``AGGREGATE_PUSHDOWN_SETTINGS``.
        """
        df = (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )
        # Spark only pushes the count down to Parquet footers when grouping by all partition columns.
        counts_df = df.groupBy(_BATCH_ID_COLUMN, "attempt", *self.partition_by).count()
        return counts_df.select(*self.partition_by, "count")

    def drop_partitions(
        self, is_expired: Callable[[str], bool], batch_id: int | str
    ) -> list[str]:
        """Delete expired partitions written by this instance and return the other expired paths."""
        unowned_dirs = []
        for committed_id, attempt_dir in self.committed(batch_id).items():
            partition_dirs = self._partitions_of(attempt_dir)
            expired_dirs = list(filter(is_expired, partition_dirs))
            if committed_id not in self._own:
                unowned_dirs += expired_dirs
                continue
            for path in (
                [self._own.pop(committed_id)]
                if expired_dirs == partition_dirs
                else expired_dirs
            ):
                files.delete_directory(self.spark, path)
        return unowned_dirs

    def _partitions_of(self, attempt_dir: str) -> list[str]:
        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        return files.glob_paths(self.spark, f"{attempt_dir}/{partition_glob}")


class SnapshotTable(_BatchFolders):
    """A table in which each batch is a full snapshot that supersedes the previous one."""

    def newest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch id below ``before``."""
        batches = self.committed().items()
        paths = [
            path for batch_id, path in batches if before is None or batch_id < before
        ]
        return self._read(paths[-1:])

    def _store(self, df: DataFrame, batch_id: int) -> None:
        previous_batch_ids = list(self._own)
        super()._store(df, batch_id)
        self._retire(previous_batch_ids)


class CompactingLog(_BatchFolders):
    """A merge-on-read table with tiered compaction.

    ``merge`` combines the rows of all batches and must give the same result however they are
    grouped. Each batch writes only its own rows, except that every 8th also compacts the previous
    7, every 64th the previous 63, and so on. After a year at one batch per minute, each row has
    been written at most 7 times, and a read opens fewer than 50 directories.

    A directory's name suffix records the first batch it covers. Without the suffix it covers only
    its own batch, so an existing ``BatchLog`` can be reopened as a ``CompactingLog``.
    """

    _batches_come_merged = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        grace: int = DEFAULT_GRACE,
    ) -> None:
        super().__init__(spark, path, schema, partition_by, grace)
        self.merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before one of the last ``grace`` batches."""
        paths = self._current(before).values()
        return self.merge(self._read(paths)) if len(paths) > 1 else self._read(paths)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        first_id = _first_covered_batch_id(batch_id)
        active_dirs = self._current(batch_id) if first_id < batch_id else {}
        dirs_to_compact = {
            active_id: path
            for active_id, path in active_dirs.items()
            if active_id >= first_id
        }
        df = df.select(*self.schema.names)
        if dirs_to_compact:
            df = self.merge(df.union(self._read(dirs_to_compact.values())))
        elif not self._batches_come_merged:
            df = self.merge(df)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        super()._store(df, batch_id)
        self._retire(dirs_to_compact)

    def _attempt_name(self, batch_id: int) -> str:
        return f"{super()._attempt_name(batch_id)}{_FROM_BATCH_SEPARATOR}{_first_covered_batch_id(batch_id)}"

    def _current(self, before: int | None) -> dict[int, str]:
        """Return the directories not superseded by compaction, considering only ids below ``before``."""
        active_dirs = {}
        for batch_id, path in reversed(self.committed().items()):
            if before is None or batch_id < before:
                active_dirs[batch_id] = path
                suffix_match = re.search(rf"{_FROM_BATCH_SEPARATOR}(\d+)$", path)
                before = int(suffix_match[1]) if suffix_match else batch_id
        return active_dirs


class LatestRowsTable(CompactingLog):
    """A table holding the last written row per ``key``. Keys must be unique within each batch.

    The files store each row's batch id in ``written_in`` for consumers that track changes.
    """

    _batches_come_merged = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
    ) -> None:
        storage_schema = StructType(
            [*_to_struct_type(schema), StructField(_WRITTEN_IN_COLUMN, LongType())]
        )
        super().__init__(
            spark,
            path,
            storage_schema,
            lambda df: get_latest_per_key(df, key, [_WRITTEN_IN_COLUMN]),
        )

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop(_WRITTEN_IN_COLUMN)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by ``batch_id``, which must be one of the last ``grace`` batches."""
        df = self._read(self.committed(batch_id).values())
        return df.filter(F.col(_WRITTEN_IN_COLUMN) == batch_id).drop(_WRITTEN_IN_COLUMN)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        super()._store(
            df.withColumn(_WRITTEN_IN_COLUMN, F.lit(batch_id).cast("bigint")), batch_id
        )


def _first_covered_batch_id(batch_id: int) -> int:
    """Return the oldest batch id covered by this batch's directory in a ``CompactingLog``."""
    batch_count = 1
    while (batch_id + 1) % (batch_count * _FAN_IN) == 0:
        batch_count *= _FAN_IN
    return batch_id + 1 - batch_count
