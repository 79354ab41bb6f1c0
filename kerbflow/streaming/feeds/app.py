"""The occupancy application: reads three lanes and the zone file, runs five concurrent feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.operators.totals import entry_weights
from kerbflow.session import build_session
from kerbflow.sinks.outputs import OutputMode, Output, open_output
from kerbflow.sources.tables import LANES
from kerbflow.sources.topics import open_source
from kerbflow.sources.zone_file import WatchedZoneFile
from kerbflow.streaming.feeds import views
from kerbflow.streaming.feeds.config import AppConfig, parse_arguments
from kerbflow.streaming.progress import enable_progress_logging
from kerbflow.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    publish,
    supervise_queries,
)
from kerbflow.workspace import get_shared_dir


@dataclass(frozen=True)
class Feed:
    """The definition of one of the application's streaming queries."""

    name: str
    lane: int
    view: Callable[[DataFrame], views.FeedView]
    mode: OutputMode
    settings: Mapping[str, str] = field(default_factory=dict)
    joins_zones: bool = False


class OccupancyApp:
    """Runs the five feeds, each with its own sink and its own checkpoint under a shared root."""

    def __init__(self, spark: SparkSession, config: AppConfig) -> None:
        self.spark = spark
        self.config = config
        self.checkpoint_root = (
            config.checkpoint_root
            or f"{get_shared_dir(spark)}/kerbflow/carpark-{config.carpark_id}"
        )

    @cached_property
    def zone_file(self) -> WatchedZoneFile:
        """The zone map, loaded lazily when the zone feed first needs it."""
        return WatchedZoneFile(self.spark, self.config.zone_file, entry_weights)

    def cap_batches(self, batch_cap: int | None) -> None:
        """Set the batch size limit for feeds started or resumed after this call."""
        self.config = replace(self.config, batch_cap=batch_cap)

    def feeds(self, lanes: Sequence[int] = LANES) -> list[Feed]:
        """Return the feeds for ``lanes``: update mode for displays, append for long-term storage."""
        config = self.config
        time_options = {"clock": config.clock, "lateness": config.lateness}

        def zone_view(records: DataFrame) -> views.FeedView:
            entries = self.zone_file.entries
            broadcast = self.zone_file.is_broadcast
            return views.build_zone_view(
                records, entries, broadcast=broadcast, **time_options
            )

        board_view = partial(views.board_view, board_id=config.board_id, **time_options)
        minute_view = partial(
            views.minute_total_view, carpark_id=config.carpark_id, **time_options
        )
        instant_view = partial(
            views.instant_total_view,
            carpark_id=config.carpark_id,
            lateness=config.lateness,
        )
        feeds = [
            Feed(
                "zone_display",
                1,
                zone_view,
                OutputMode.UPDATE,
                LARGE_STATE_SETTINGS,
                joins_zones=True,
            ),
            Feed("led_display", 1, board_view, OutputMode.UPDATE, SMALL_STATE_SETTINGS),
            Feed("total_1", 1, minute_view, OutputMode.APPEND, SMALL_STATE_SETTINGS),
            Feed("total_2", 2, instant_view, OutputMode.APPEND),
            Feed("total_3", 3, instant_view, OutputMode.APPEND),
        ]
        return [feed for feed in feeds if feed.lane in lanes]

    def output(self, feed: Feed) -> Output:
        """Return the sink that a feed publishes to."""
        return open_output(self.config.outputs[feed.name], feed.mode, views.RECORD_KEY)

    def published(self, feed: Feed) -> DataFrame:
        """Read a feed's published records from its directory or topic."""
        return self.output(feed).read(
            self.spark, StructType.fromDDL(views.RECORD_SCHEMA)
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume a feed and print its output schema."""
        config = self.config
        checkpoint = f"{self.checkpoint_root}/{feed.name}"
        source = open_source(config.lanes[feed.lane], config.start, config.batch_cap)
        view = feed.view(source.stream(self.spark, checkpoint))
        print(f"Schema of {feed.name}:")
        view.rows().printSchema()
        trigger = None if config.catch_up else config.triggers[feed.lane]
        return publish(
            view.records(), self.output(feed), checkpoint, trigger, feed.settings
        )

    def run(
        self,
        feeds: Sequence[Feed] | None = None,
        monitor: Callable[[Feed, StreamingQuery], None] = lambda feed, query: None,
    ) -> None:
        """Run ``feeds`` (default: all) until they terminate. If one fails, stop the rest and raise.

        About once a second, check for a replaced zone file and call ``monitor`` for each feed.
        """
        feeds_by_query_id: dict[str, Feed] = {}

        def start_feed(feed: Feed) -> StreamingQuery:
            query = self.start(feed)
            feeds_by_query_id[query.id] = feed
            return query

        def poll_query(query: StreamingQuery) -> StreamingQuery:
            feed = feeds_by_query_id[query.id]
            monitor(feed, query)
            if feed.joins_zones:
                return self.zone_file.keep_up(query, partial(start_feed, feed))
            return query

        supervise_queries(map(start_feed, feeds or self.feeds()), poll_query)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the application from the command line."""
    config = parse_arguments(argv)
    with build_session(f"kerbflow-carpark-{config.carpark_id}") as spark:
        enable_progress_logging(spark)
        OccupancyApp(spark, config).run()
