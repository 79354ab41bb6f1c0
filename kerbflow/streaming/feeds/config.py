"""Application configuration and command-line parsing."""

import argparse
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NoReturn

from kerbflow.operators.totals import DEFAULT_CARPARK_ID, DEFAULT_LATENESS, Clock
from kerbflow.sources.topics import StartPosition, topic_address
from kerbflow.streaming.deployment import LIVE_TRIGGER
from kerbflow.streaming.feeds.views import DEFAULT_BOARD_ID

CLUSTERS = ("local", "analytics")

# All lanes are read from the local cluster, which the gateways publish to.
LANE_TOPICS = {1: "bay-readings-1", 2: "bay-readings-2", 3: "bay-readings-3"}

# Default (cluster, topic) for each feed, used unless its address is overridden.
FEED_ROUTES = {
    "zone_display": ("local", "zone-display"),
    "led_display": ("analytics", "board-display"),
    "total_1": ("analytics", "site-totals"),
    "total_2": ("analytics", "site-totals-2"),
    "total_3": ("analytics", "site-totals-3"),
}


@dataclass(frozen=True)
class AppConfig:
    """Everything that the five feeds need. An address is ``kafka://host:port/topic`` or a path."""

    lanes: Mapping[int, str]
    outputs: Mapping[str, str]
    triggers: Mapping[int, str]
    zone_file: str
    checkpoint_root: str | None = None
    start: StartPosition = StartPosition.NEWEST
    batch_cap: int | None = None
    clock: Clock = Clock.WALL
    lateness: timedelta = DEFAULT_LATENESS
    carpark_id: int = DEFAULT_CARPARK_ID
    board_id: str = DEFAULT_BOARD_ID
    catch_up: bool = False

    def __post_init__(self) -> None:
        self.clock.check_cap(self.batch_cap)


class _ArgumentParser(argparse.ArgumentParser):
    """Argument parser that exits with status 1 on invalid arguments."""

    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


def milliseconds(text: str) -> timedelta:
    """Parse an option value in milliseconds into a timedelta."""
    return timedelta(milliseconds=int(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="kerbflow",
        description="Publish a car park's occupancy feeds from its three lanes of slot messages.",
        epilog="An ADDRESS is kafka://host:port/topic or a folder. An output may be 'console'.",
        fromfile_prefix_chars="@",
    )
    add_arg = parser.add_argument
    add_arg("lane2_trigger", help="trigger interval of lane 2, such as '12 seconds'")
    add_arg("lane3_trigger", help="trigger interval of lane 3, such as '6 seconds'")
    add_arg("--lane1-trigger", default=LIVE_TRIGGER, help="default: %(default)s")
    add_arg("--zone-file", default="zones.csv", help="CSV map from sensors to zones")
    add_arg("--checkpoint-root", help="default: a folder under spark.checkpoint.dir")
    for cluster in CLUSTERS:
        add_arg(
            f"--{cluster}-cluster",
            default="kafka://localhost:9092",
            help="kafka://host:port, or a folder with one folder per topic",
        )
    for lane in LANE_TOPICS:
        add_arg(
            f"--lane{lane}", metavar="ADDRESS", help="read this lane from elsewhere"
        )
    for feed in FEED_ROUTES:
        add_arg(
            f"--{feed.replace('_', '-')}",
            metavar="ADDRESS",
            help="send this feed elsewhere",
        )
    add_arg(
        "--start",
        type=StartPosition,
        choices=list(StartPosition),
        default=StartPosition.NEWEST,
    )
    add_arg(
        "--batch-cap",
        type=int,
        help="most records (Kafka) or files (folder) in a batch",
    )
    add_arg(
        "--clock",
        type=Clock,
        choices=list(Clock),
        default=Clock.WALL,
        help="'arrival' replays lane 1 by the broker's times; default: %(default)s",
    )
    add_arg(
        "--lateness-ms", dest="lateness", type=milliseconds, default=DEFAULT_LATENESS
    )
    add_arg("--carpark-id", type=int, default=DEFAULT_CARPARK_ID)
    add_arg("--board-id", default=DEFAULT_BOARD_ID, help="address of the LED board")
    add_arg(
        "--catch-up", action="store_true", help="work off the present input, then end"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> AppConfig:
    """Parse command-line arguments into an ``AppConfig``, exiting if they are invalid."""
    args = vars(_build_parser().parse_args(argv))

    def resolve_address(cluster: str, topic: str) -> str:
        return topic_address(args[f"{cluster}_cluster"], topic)

    return AppConfig(
        lanes={
            lane: args[f"lane{lane}"] or resolve_address("local", topic)
            for lane, topic in LANE_TOPICS.items()
        },
        outputs={
            feed: args[feed] or resolve_address(*route)
            for feed, route in FEED_ROUTES.items()
        },
        triggers={lane: args[f"lane{lane}_trigger"] for lane in LANE_TOPICS},
        zone_file=args["zone_file"],
        checkpoint_root=args["checkpoint_root"],
        start=args["start"],
        batch_cap=args["batch_cap"],
        clock=args["clock"],
        lateness=args["lateness"],
        carpark_id=args["carpark_id"],
        board_id=args["board_id"],
        catch_up=args["catch_up"],
    )
