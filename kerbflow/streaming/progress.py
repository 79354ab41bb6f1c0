"""Per-batch progress logging for monitoring streaming queries."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_log = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Logs the size of each batch, and warns when the watermark has dropped late input.

    Spark counts dropped rows after each task's partial aggregation, so the warning reports
    partial totals and is a lower bound on the number of messages lost.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("%s started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"{progress.name} batch {progress.batchId}"
        num_state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        num_dropped_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        _log.info(
            "%s: %d records in %d ms, %d rows of state",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
            num_state_rows,
        )
        if num_dropped_rows:
            _log.warning(
                "%s: %d partial totals dropped as late", batch_label, num_dropped_rows
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("%s %s", event.id, "failed" if event.exception else "ended")


def enable_progress_logging(spark: SparkSession) -> None:
    """Log package messages and the progress of all the session's streaming queries to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    spark.streams.addListener(ProgressLogListener())
