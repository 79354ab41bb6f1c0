"""Persisted micro-batch metrics for detecting feeds that stall, lag or drop input."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from kerbflow.functions.times import shift_timestamp
from kerbflow.sinks.batches import CompactingLog
from kerbflow.sources.tables import lane_table, read_table
from kerbflow.streaming.deployment import Deployment, StreamRun
from kerbflow.streaming.feeds.app import Feed
from kerbflow.streaming.feeds.deliveries import split_by_arrival, deliver
from kerbflow.streaming.feeds.replays import FAST_LANES, build_app
from kerbflow.workspace import new_run_dir

_PROGRESS_SCHEMA = (
    "lane int, start_no int, batch_no bigint, began_at timestamp, input_count bigint, "
    "newest_time timestamp, late_totals bigint, published_count bigint, open_count bigint, "
    "busy_seconds double"
)


class ProgressTable:
    """Metrics table with one row per micro-batch, for feeds that publish final totals.

    Metrics come from Spark's built-in progress reports, so query plans and output are unaffected.
    Writes are keyed by batch ID and are therefore idempotent. A batch that completes in the second
    before a crash may be missing.
    """

    def __init__(self, spark: SparkSession, path: str, feeds: Sequence[Feed]) -> None:
        self.spark = spark
        self._logs = {
            feed.name: CompactingLog(
                spark, f"{path}/{feed.name}", _PROGRESS_SCHEMA, lambda df: df
            )
            for feed in feeds
        }
        self._newest = {
            name: max(log.committed(), default=-1) for name, log in self._logs.items()
        }

    def record(self, start_no: int, feed: Feed, query: StreamingQuery) -> None:
        """Store metrics for batches completed since the last call, tagged with ``start_no``."""
        for progress in query.recentProgress:
            if (
                progress.batchId > self._newest[feed.name]
                and "addBatch" in progress.durationMs
            ):
                metrics_df = self._row(feed.lane, start_no, progress)
                self._logs[feed.name].write(metrics_df, progress.batchId)
                self._newest[feed.name] = progress.batchId

    def batches(self) -> DataFrame:
        """Return the stored batch metrics for all feeds."""
        return reduce(DataFrame.union, [log.read() for log in self._logs.values()])

    def _row(
        self, lane: int, start_no: int, progress: StreamingQueryProgress
    ) -> DataFrame:
        [state_operator] = progress.stateOperators
        metrics = (
            lane,
            start_no,
            progress.batchId,
            progress.timestamp,
            progress.numInputRows,
            progress.eventTime.get("max"),
            state_operator.numRowsDroppedByWatermark,
            state_operator.numRowsRemoved,
            state_operator.numRowsTotal,
            progress.batchDuration / 1000,
        )
        metrics_struct = F.struct(*map(F.lit, metrics)).cast(
            f"struct<{_PROGRESS_SCHEMA}>"
        )
        return self.spark.range(0, 1, numPartitions=1).select(
            F.inline(F.array(metrics_struct))
        )


def summarize_progress_by_start(
    metrics_df: DataFrame, lateness: timedelta
) -> DataFrame:
    """Aggregate metrics per feed and run, including the final watermark and open total count."""
    cumulative_window = Window.partitionBy("lane").orderBy("start_no")
    return metrics_df.groupBy("lane", "start_no").agg(
        F.sum("input_count").alias("input_count"),
        shift_timestamp(
            F.max(F.max("newest_time")).over(cumulative_window), -lateness
        ).alias("watermark"),
        (F.sum("late_totals") > 0).alias("dropped_late"),
        F.sum("published_count").alias("published_count"),
        F.max_by("open_count", "batch_no").alias("open_count"),
        F.sum("busy_seconds").alias("busy_seconds"),
    )


def feed_progress_log(
    spark: SparkSession, data_dir: str, deliveries: int = 4
) -> DataFrame:
    """Replay the lanes of the two event-time feeds in stages and summarize each stage's metrics.

    Each lane is split into ``deliveries`` equal arrival-time intervals. The feeds restart for each.
    """
    run_dir = new_run_dir(spark, "feed_progress_log")
    source_paths = {
        table: f"{run_dir}/{table}" for table in map(lane_table, FAST_LANES)
    }
    run = StreamRun(
        spark,
        data_dir,
        "feed_progress_log",
        Deployment(run_dir, addresses=source_paths),
    )
    app = build_app(run)
    feeds = app.feeds(FAST_LANES)
    progress_table = ProgressTable(spark, f"{run_dir}/progress", feeds)

    parts_by_lane = [
        split_by_arrival(read_table(spark, data_dir, table), deliveries).parts
        for table in source_paths
    ]
    for start_no, delivery_dfs in enumerate(zip(*parts_by_lane, strict=True), start=1):
        for records, source_path in zip(
            delivery_dfs, source_paths.values(), strict=True
        ):
            deliver(records, source_path)
        app.run(feeds, partial(progress_table.record, start_no))
    summary_df = summarize_progress_by_start(
        progress_table.batches(), app.config.lateness
    )
    return summary_df.filter(F.col("input_count") > 0).withColumnRenamed(
        "start_no", "delivery"
    )
