"""Simulations of operational scenarios, run against the stored lanes.

Each one writes a lane's records, unchanged, to a folder source in stages and simulates a
restart, a zone file reload, a late first start or a backlog. The result is the output that the
feed's consumers would have received.
"""

import time
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.operators.readings import timed_readings
from kerbflow.operators.totals import (
    Clock,
    try_cast_int,
    compute_carpark_totals,
    get_readings_with_processing_time,
    entry_weights,
    compute_zone_totals,
)
from kerbflow.operators.zones import apply_zone_edits
from kerbflow.sinks.outputs import ChangeLog
from kerbflow.sources.tables import read_table
from kerbflow.sources.topics import FolderSource, StartPosition
from kerbflow.sources.zone_file import (
    WatchedZoneFile,
    format_zone_lines,
    read_zone_entries,
    export_zone_file,
)
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.feeds.deliveries import (
    split_by_arrival,
    deliver,
    deliver_atomically,
    deliver_capped,
)
from kerbflow.streaming.feeds.replays import build_app
from kerbflow.streaming.feeds.views import parse_published_total
from kerbflow.streaming.runner import LARGE_STATE_SETTINGS, publish
from kerbflow.workspace import new_run_dir

_MIN_CATCHUP_BATCHES = 3
_ZONE_TOTAL_SCHEMA = "processing_time timestamp, zone_id int, zone_occupancy int"


def event_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the event-time feed halfway through lane 2 and resume it from its checkpoint.

    Aggregation state and the watermark are restored. ``published_in`` is the run that emitted a total.
    """
    run = StreamRun(spark, data_dir, "event_feed_restart", TRIAL_DEPLOYMENT)
    halves = split_by_arrival(read_table(spark, data_dir, "lane2_records"), 2)
    source = FolderSource(f"{run.folder}/lane", StartPosition.EARLIEST)
    for start_no, delivery_df in enumerate(halves.parts, start=1):
        deliver(delivery_df, source.path)
        totals = _compute_event_time_totals(source.stream(spark))
        published_df = run.append(totals.withColumn("published_in", F.lit(start_no)))
    return published_df


def feed_start_at_newest(
    spark: SparkSession, data_dir: str, start: StartPosition = StartPosition.NEWEST
) -> DataFrame:
    """Start an event-time feed with the first half of lane 3 already in its source.

    By default that backlog is skipped and does not advance the watermark. The second half
    arrives while the feed is stopped and is read in full, as only the first start skips data.
    """
    run = StreamRun(spark, data_dir, "feed_start_at_newest", TRIAL_DEPLOYMENT)
    halves = split_by_arrival(read_table(spark, data_dir, "lane3_records"), 2)
    source = FolderSource(f"{run.folder}/lane", start)
    for delivery_df in halves.parts:
        deliver(delivery_df, source.path)
        published_df = run.append(
            _compute_event_time_totals(source.stream(spark, run.checkpoint))
        )
    return published_df


def zone_feed_map_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the zone file halfway through a running zone feed, applying the edits made so far.

    Later readings are aggregated under their new zones. Earlier totals are unchanged.
    """
    run = StreamRun(spark, data_dir, "zone_feed_map_reload", TRIAL_DEPLOYMENT)
    (first_half_df, second_half_df), (cutoff, _) = split_by_arrival(
        read_table(spark, data_dir, "lane1_records"), 2
    )
    edits = read_table(spark, data_dir, "zone_map_edits").filter(
        F.col("edited_at") <= cutoff
    )
    updated_lines = format_zone_lines(
        apply_zone_edits(read_zone_entries(spark, data_dir), edits)
    )

    zone_file = WatchedZoneFile(spark, export_zone_file(spark, data_dir), entry_weights)
    lane_path = f"{run.folder}/lane"
    source = FolderSource(f"{lane_path}/*", StartPosition.EARLIEST)
    output = ChangeLog(run.output_path, ["processing_time", "zone_id"])

    def start_feed() -> StreamingQuery:
        readings = get_readings_with_processing_time(source.stream(spark))
        totals = compute_zone_totals(readings, zone_file.entries, "processing_time")
        output_df = totals.select(
            "processing_time", "zone_id", try_cast_int("zone_occupancy")
        )
        return publish(
            output_df, output, run.checkpoint, "0 seconds", LARGE_STATE_SETTINGS
        )

    deliver_atomically(first_half_df, lane_path, "early")
    query = start_feed()
    try:
        query.processAllAvailable()
        updated_lines.write.mode("overwrite").text(zone_file.path)
        query = zone_file.keep_up(query, start_feed)
        deliver_atomically(second_half_df, lane_path, "late")
        # The first call may return on a trigger that listed the source before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    return output.read(spark, StructType.fromDDL(_ZONE_TOTAL_SCHEMA))


def rate_capped_catchup(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Process all of lane 1 in rate-limited batches and sum the published totals per zone.

    The limit defaults to a third of the backlog. A folder source limits batches by file count, so
    the backlog is written to files of bounded size and each batch reads as many as fit the limit.
    """
    run = StreamRun(spark, data_dir, "rate_capped_catchup", TRIAL_DEPLOYMENT)
    records = read_table(spark, data_dir, "lane1_records")
    max_records = records_per_batch or max(1, records.count() // _MIN_CATCHUP_BATCHES)
    lane_path = f"{run.folder}/lane"
    source = FolderSource(
        lane_path,
        StartPosition.EARLIEST,
        deliver_capped(records, lane_path, max_records),
    )

    readings = get_readings_with_processing_time(source.stream(spark), Clock.WALL)
    totals = compute_zone_totals(
        readings, read_zone_entries(spark, data_dir), "processing_time"
    )
    published_df = run.update(
        totals, ["processing_time", "zone_id"], LARGE_STATE_SETTINGS
    )
    return published_df.groupBy("zone_id").agg(
        F.sum("pair_count").alias("pair_count"),
        F.sum("zone_occupancy").alias("occupancy_sum"),
        F.count("*").alias("batch_count"),
    )


class RateLimitedFeeds:
    """Runs the application's three lane 1 feeds over successive deliveries with a batch size limit.

    The feeds use the wall clock, so they accept arbitrarily old records, such as those from a
    lagging partition. By default a batch reads at most half of a delivery. One application
    instance is reused for all deliveries, so the zone map's size is computed only once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, records_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.records_per_batch = records_per_batch
        self._folder = new_run_dir(spark, "capped_feeds")
        self._lane = f"{self._folder}/lane"
        self._zone_file = export_zone_file(spark, data_dir)
        self._worked_off_at: list[float] = []
        deployment = Deployment(self._folder, addresses={"lane1_records": self._lane})
        run = StreamRun(spark, data_dir, "capped_feeds", deployment)
        self._app = build_app(run, zone_file=self._zone_file)

    def work_off(self, records: DataFrame) -> None:
        """Append records to the source and resume the feeds from checkpoints until caught up."""
        max_records = self.records_per_batch or max(1, ceil(records.count() / 2))
        self._app.cap_batches(deliver_capped(records, self._lane, max_records))
        self._app.run(self._app.feeds([1]))
        self._worked_off_at.append(time.time())

    def published_sums(self) -> DataFrame:
        """Return the sum and count of published totals per ``feed``, ``delivery`` and ``key``."""
        app = self._app
        published_dfs = [
            app.published(feed).withColumn("feed", F.lit(feed.name))
            for feed in app.feeds([1])
        ]
        epoch_seconds = F.col("total_time").cast("double")
        delivery_no = sum(
            (
                (epoch_seconds > end_time).cast("int")
                for end_time in self._worked_off_at
            ),
            F.lit(1),
        )
        return (
            reduce(DataFrame.unionByName, published_dfs)
            .groupBy("feed", delivery_no.alias("delivery"), "key")
            .agg(
                F.sum(parse_published_total()).alias("occupancy_sum"),
                F.count("*").alias("batch_count"),
            )
        )


def _compute_event_time_totals(records: DataFrame) -> DataFrame:
    totals = compute_carpark_totals(timed_readings(records), "event_time")
    return totals.select("carpark_id", "event_time", try_cast_int("slot_occupancy"))
