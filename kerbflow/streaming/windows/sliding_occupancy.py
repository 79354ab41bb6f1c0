"""Sliding-window occupancy rates that provide a smoothed trend for the zone displays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import to_interval_string, floor_timestamp
from kerbflow.operators.readings import valid_readings
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_COUNT_COLUMNS = ("reading_count", "taken_count")
_WINDOWS_SCHEMA = (
    "zone_id int, window_start timestamp, reading_count bigint, taken_count bigint"
)


class SlidingOccupancyRates(ForeachBatchJob):
    """Computes each zone's fraction of occupied readings in broker-time windows sliding by ``step``.

    Per-batch counts are accumulated in a table, and no watermark closes a window. A reading is
    therefore counted no matter how far its partition lags behind the others.
    """

    def __init__(
        self,
        run: StreamRun,
        members: DataFrame,
        length: timedelta = timedelta(minutes=15),
        step: timedelta = timedelta(minutes=5),
    ) -> None:
        if length % step:
            raise ValueError("The length of a window must be a whole number of steps.")
        super().__init__(run)
        self.members = members
        self.length = length
        self.step = step
        self.counts = self.merging_log("counts", _WINDOWS_SCHEMA, _sum_by_zone_window)

    def decode(self, records: DataFrame) -> DataFrame:
        step_start = floor_timestamp("broker_time", self.step).alias("step_start")
        return valid_readings(records).select("node_id", step_start, "occupied")

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate to one row per sensor and step, regardless of message volume."""
        return batch.groupBy("node_id", "step_start").agg(
            F.count("*").alias("reading_count"), F.sum("occupied").alias("taken_count")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window(
            "step_start", to_interval_string(self.length), to_interval_string(self.step)
        )
        counts_with_zone = batch.join(self.members, "node_id")
        self.counts.write(
            counts_with_zone.withColumn("window_start", window["start"]), batch_id
        )

    def result(self) -> DataFrame:
        occupancy_rate = F.col("taken_count") / F.col("reading_count")
        return self.counts.read().withColumn("taken_share", occupancy_rate)


def _sum_by_zone_window(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return counts.groupBy("zone_id", "window_start").agg(*sums)


def zone_sliding_occupancy_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Maintain zone occupancy rates from lane 1 over 15-minute windows sliding every 5 minutes."""
    run = StreamRun(spark, data_dir, "zone_sliding_occupancy_stream", deployment)
    return SlidingOccupancyRates(run, run.zone_members()).consume(
        run.records("lane1_records")
    )
