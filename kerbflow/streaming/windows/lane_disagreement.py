"""Detection of conflicting readings between the two fast lanes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    to_window_index,
)
from kerbflow.operators.hot_keys import (
    SALT_COLUMNS,
    find_hot_join_keys,
    salt_join_side,
    sample_sources,
)
from kerbflow.operators.readings import is_valid, timed_readings
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import checkpoint_dataframe

# Maximum event-time difference for two readings to be compared.
TOLERANCE = timedelta(seconds=30)

# Minimum retention of a reading, in event time, to allow for an out-of-order match.
MAX_LANE_LAG = timedelta(minutes=30)

_LANES = (2, 3)
_TIME_BUCKET_WIDTH = 4 * TOLERANCE
_JOIN_KEY = ("node_id", "span", "lane3_occupied")
_READINGS_SCHEMA = (
    "lane int, partition_no int, record_offset bigint, broker_time timestamp, "
    "node_id string, event_time timestamp, occupied int"
)
# Maps the suffix of each per-lane output column to its source column.
_COLUMNS_BY_SUFFIX = {
    "partition": "partition_no",
    "offset": "record_offset",
    "time": "event_time",
    "occupied": "occupied",
}
_PAIRS_SCHEMA = (
    "node_id string, "
    "lane2_partition int, lane2_offset bigint, lane2_time timestamp, lane2_occupied int, "
    "lane3_partition int, lane3_offset bigint, lane3_time timestamp, lane3_occupied int"
)


def join_sides(
    for_lane2: DataFrame, for_lane3: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return lane 2 readings from one input, lane 3 readings from the other, and their join key.

    The key consists of the sensor, a time bucket and the opposite of lane 2's occupancy flag, so
    readings that agree never match and a high-volume sensor is spread across partitions. Any
    remaining hot keys, such as a burst of messages with the same timestamp, are salted.
    """
    lane2, lane3 = _add_join_keys(for_lane2, for_lane3)
    samples = sample_sources([for_lane2, for_lane3])
    if not samples:
        return lane2, lane3, list(_JOIN_KEY)
    hot_keys = checkpoint_dataframe(
        find_hot_join_keys(*_add_join_keys(*samples), _JOIN_KEY)
    )
    lane2 = salt_join_side(
        lane2, "left", hot_keys, _JOIN_KEY, ["lane2_partition", "lane2_offset"]
    )
    lane3 = salt_join_side(
        lane3, "right", hot_keys, _JOIN_KEY, ["lane3_partition", "lane3_offset"]
    )
    return lane2, lane3, [*_JOIN_KEY, *SALT_COLUMNS]


def find_disagreements(for_lane2: DataFrame, for_lane3: DataFrame) -> DataFrame:
    """Return pairs of readings from one sensor that are within ``TOLERANCE`` but differ in occupancy."""
    lane2, lane3, join_key = join_sides(for_lane2, for_lane3)
    return (
        lane2.join(lane3, join_key)
        .filter(
            F.abs(micros_between("lane2_time", "lane3_time")) <= to_micros(TOLERANCE)
        )
        .select(
            "node_id",
            *[
                f"lane{lane}_{suffix}"
                for lane in _LANES
                for suffix in _COLUMNS_BY_SUFFIX
            ],
        )
    )


def _add_join_keys(
    for_lane2: DataFrame, for_lane3: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the join key to both sides, exploding lane 2 into every time bucket within ``TOLERANCE``."""
    time_buckets = F.sequence(
        to_window_index(shift_timestamp("lane2_time", -TOLERANCE), _TIME_BUCKET_WIDTH),
        to_window_index(shift_timestamp("lane2_time", TOLERANCE), _TIME_BUCKET_WIDTH),
    )
    lane2 = _select_lane(for_lane2, 2).select(
        "*",
        F.explode(time_buckets).alias("span"),
        (1 - F.col("lane2_occupied")).alias("lane3_occupied"),
    )
    return lane2, _select_lane(for_lane3, 3).withColumn(
        "span", to_window_index("lane3_time", _TIME_BUCKET_WIDTH)
    )


def _select_lane(readings: DataFrame, lane: int) -> DataFrame:
    lane_columns = [
        F.col(name).alias(f"lane{lane}_{suffix}")
        for suffix, name in _COLUMNS_BY_SUFFIX.items()
    ]
    return readings.filter(F.col("lane") == lane).select("node_id", *lane_columns)


class LaneDisagreements(ForeachBatchJob):
    """Joins each batch to itself and to a table of recent readings, so each pair is found once.

    Hot keys are detected per batch, which the state of a stream-stream join wouldn't allow.
    A reading is retained at least until both lanes have advanced ``lateness`` past it.
    """

    def __init__(self, run: StreamRun, lateness: timedelta = MAX_LANE_LAG) -> None:
        super().__init__(run)
        self.lateness = lateness
        self.recent = self.merging_log("recent", _READINGS_SCHEMA, self._still_waiting)
        self.pairs = self.findings("pairs", _PAIRS_SCHEMA)
        self.progress = self.snapshots("progress", "lane int, reached timestamp")
        self._horizon: int | None = None

    def decode(self, records: DataFrame) -> DataFrame:
        return (
            timed_readings(records).filter(is_valid()).select(*self.recent.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        progress = batch.select("lane", _capped_event_time().alias("reached"))
        pairs = find_disagreements(batch, batch)
        if batch_id:
            previous_progress = self.progress.newest(before=batch_id)
            lane_count, min_progress_micros = previous_progress.agg(
                F.count("*"), F.min(F.unix_micros("reached"))
            ).first()
            if lane_count == len(_LANES):
                self._horizon = min_progress_micros - to_micros(
                    self.lateness + TOLERANCE
                )
            buffered = self.recent.read(before=batch_id)
            pairs = find_disagreements(batch, batch.union(buffered)).union(
                find_disagreements(buffered, batch)
            )
            progress = progress.union(previous_progress)
        self.pairs.write(pairs, batch_id)
        self.recent.write(batch, batch_id)
        latest_progress = progress.groupBy("lane").agg(
            F.max("reached").alias("reached")
        )
        self.progress.write(latest_progress, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _still_waiting(self, readings: DataFrame) -> DataFrame:
        if self._horizon is None:
            return readings
        return readings.filter(
            _capped_event_time() >= F.timestamp_micros(F.lit(self._horizon))
        )


def _capped_event_time() -> Column:
    """Cap event time at broker time, so future-dated readings can't evict others or never expire."""
    return F.least("event_time", "broker_time")


def lane_disagreement_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Join the lane 2 and lane 3 streams and return the readings on which they disagree."""
    run = StreamRun(spark, data_dir, "lane_disagreement_stream", deployment)
    return LaneDisagreements(run, max(deployment.lateness, MAX_LANE_LAG)).consume(
        run.lanes(_LANES)
    )
