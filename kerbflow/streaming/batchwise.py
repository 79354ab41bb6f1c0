"""Base class for streaming jobs that apply each micro-batch to their own tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbflow.sinks.batches import (
    BatchLog,
    LatestRowsTable,
    CompactingLog,
    SnapshotTable,
)
from kerbflow.streaming.deployment import StreamRun
from kerbflow.streaming.runner import start_query
from kerbflow.workspace import cached

# A batch is only cached for seconds, so compressing it would cost more than reading it twice.
_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class ForeachBatchJob(ABC):
    """A ``foreachBatch`` job that stores both its output and its state in tables.

    Spark's built-in keyed state would send all of a hot sensor's rows to a single task, whereas
    a batch plan can split them. Batch ``n`` reads the state written by batch ``n - 1`` and writes
    each table at most once, so a restart neither loses nor duplicates data.
    """

    def __init__(self, run: StreamRun) -> None:
        self.run = run

    @abstractmethod
    def decode(self, records: DataFrame) -> DataFrame:
        """Decode a stream of broker records into the columns the job needs."""

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a decoded batch to the data that ``apply`` needs."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one summarised batch. The batch is cached, so the source is read only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its tables."""

    def log(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> BatchLog:
        """Return a table in the job directory for large appends, which are never rewritten."""
        return BatchLog(
            self.run.spark, f"{self.run.folder}/{name}", schema, partition_by
        )

    def findings(self, name: str, schema: str) -> CompactingLog:
        """Return a table in the job directory for small appends, compacted into a few files."""
        return self.merging_log(name, schema, lambda df: df)

    def merging_log(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> CompactingLog:
        """Return a table in the job directory that combines all batches using ``merge``."""
        return CompactingLog(self.run.spark, f"{self.run.folder}/{name}", schema, merge)

    def latest_rows(
        self, name: str, schema: str, key: Sequence[str]
    ) -> LatestRowsTable:
        """Return a table in the job directory that upserts rows by ``key``."""
        return LatestRowsTable(self.run.spark, f"{self.run.folder}/{name}", schema, key)

    def snapshots(self, name: str, schema: str) -> SnapshotTable:
        """Return a table in the job directory that persists state between batches."""
        return SnapshotTable(self.run.spark, f"{self.run.folder}/{name}", schema)

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of broker records."""
        run = self.run
        writer = self.decode(records).writeStream.foreachBatch(self._process)
        return start_query(
            run.spark, writer, run.checkpoint, run.deployment.trigger, _SETTINGS
        )

    def consume(self, records: DataFrame) -> DataFrame:
        """Run the job on a stream of broker records, await termination and return the result."""
        self.run.wait_for(self.start(records))
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.summarise(batch, batch_id)) as summary:
            self.apply(summary, batch_id)
