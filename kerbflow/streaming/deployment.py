"""Deployment of streaming jobs, as trial runs on stored tables or long-running on live topics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import files
from kerbflow.operators.totals import DEFAULT_LATENESS, Clock
from kerbflow.operators.zones import get_memberships
from kerbflow.schemas import TIMESTAMP_TYPE_CREATE_TIME
from kerbflow.sinks.outputs import AppendTable, ChangeLog, StoredOutput
from kerbflow.sources.tables import LANES, read_table, table_path, union_lanes
from kerbflow.sources.topics import StartPosition, open_source
from kerbflow.sources.zone_file import (
    ZoneMapTransform,
    WatchedZoneFile,
    read_zone_entries,
    export_zone_file,
)
from kerbflow.streaming.runner import publish, supervise_queries
from kerbflow.workspace import new_run_dir

LIVE_TRIGGER = "1 minute"


@dataclass(frozen=True)
class Deployment:
    """Settings shared by all streaming jobs. The defaults configure a trial run.

    Attributes:
        folder: Directory for the job's checkpoint and tables. Reusing it resumes the job from
            its checkpoint. If unset, each run gets a new directory.
        trigger: Trigger interval, such as ``"1 minute"``, for running live until stopped. If
            unset, the job processes the available input and terminates.
        addresses: Source overrides, mapping a table name to a ``kafka://`` topic or a directory.
        zone_file: CSV file that overrides the data directory's zone map.
        start: Starting position of each source on the first run.
        batch_cap: Maximum records (Kafka) or files (directory) per batch from each source.
        lateness: Watermark delay for jobs that use one. Jobs that need a longer delay extend it.
        clock: Time source for the lane 1 feeds. See ``StreamRun.clock`` for the default.
    """

    folder: str | None = None
    trigger: str | None = None
    addresses: Mapping[str, str] = field(default_factory=dict)
    zone_file: str | None = None
    start: StartPosition = StartPosition.EARLIEST
    batch_cap: int | None = None
    lateness: timedelta = DEFAULT_LATENESS
    clock: Clock | None = None

    def __post_init__(self) -> None:
        if self.clock:
            self.clock.check_cap(self.batch_cap)


TRIAL_DEPLOYMENT = Deployment()


def live(folder: str, **choices: object) -> Deployment:
    """Create a deployment that by default starts at the latest input and triggers every minute."""
    return replace(
        Deployment(folder, LIVE_TRIGGER, start=StartPosition.NEWEST), **choices
    )


class StreamRun:
    """The sources and output locations for one run of the streaming job ``name``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, deployment: Deployment
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.deployment = deployment
        self.folder = deployment.folder or new_run_dir(spark, name)
        self.checkpoint = f"{self.folder}/checkpoint"
        self.output_path = f"{self.folder}/output"
        self._wall_clock_note = f"{self.folder}/_wall_clock"
        self._watched: WatchedZoneFile | None = None

    def part(self, name: str) -> "StreamRun":
        """Create a child run, in its own subdirectory, for one query of a multi-query job."""
        deployment = replace(self.deployment, folder=f"{self.folder}/{name}")
        return StreamRun(self.spark, self.data_dir, name, deployment)

    def clock(self) -> Clock:
        """Return the configured clock, or a default that cannot drop lane 1 records.

        The default is the wall clock, except for an uncapped replay of the stored lane with only
        broker-assigned timestamps. Once a job has used the wall clock, it must keep using it.
        """
        config = self.deployment
        if config.clock == Clock.ARRIVAL:
            if self.has_used_wall_clock():
                raise ValueError(
                    "After the wall clock, every time of arrival would be late."
                )
            return Clock.ARRIVAL
        is_replay = not (
            config.trigger or config.batch_cap or "lane1_records" in config.addresses
        )
        if (
            is_replay
            and not config.clock
            and (not config.folder or self._can_resume_by_arrival())
        ):
            return Clock.ARRIVAL
        files.create_directory(self.spark, self._wall_clock_note)
        return Clock.WALL

    def has_used_wall_clock(self) -> bool:
        """Return whether any run in this directory has timestamped totals with the wall clock."""
        return bool(files.glob_paths(self.spark, self._wall_clock_note))

    def _can_resume_by_arrival(self) -> bool:
        records = read_table(self.spark, self.data_dir, "lane1_records")
        create_time_records = records.filter(
            F.col("timestamp_type") == TIMESTAMP_TYPE_CREATE_TIME
        )
        return not self.has_used_wall_clock() and create_time_records.isEmpty()

    def address(self, table: str) -> str:
        """Resolve a table name to its source topic or directory."""
        return self.deployment.addresses.get(table) or table_path(self.data_dir, table)

    def records(self, table: str) -> DataFrame:
        """Read a table's source as a stream of broker records."""
        source = open_source(
            self.address(table), self.deployment.start, self.deployment.batch_cap
        )
        return source.stream(self.spark, f"{self.checkpoint}/{table}")

    def lanes(self, lanes: Sequence[int] = LANES) -> DataFrame:
        """Union the records of several lanes into one stream with a ``lane`` column."""
        return union_lanes(self.records, lanes)

    def zone_file(self) -> str:
        """Return the configured zone file path, or export a new file from the data directory."""
        return self.deployment.zone_file or export_zone_file(self.spark, self.data_dir)

    def zone_file_entries(self, transform: ZoneMapTransform | None = None) -> DataFrame:
        """Return the zone file's entries and watch the file for replacement.

        Streams that join them outside ``foreachBatch`` pass ``transform`` to build the static side.
        """
        self._watched = WatchedZoneFile(self.spark, self.zone_file(), transform)
        return self._watched.entries

    def zone_entries(self, transform: ZoneMapTransform | None = None) -> DataFrame:
        """Read entries from the configured zone file, falling back to the data directory."""
        if self.deployment.zone_file:
            return self.zone_file_entries(transform)
        return read_zone_entries(self.spark, self.data_dir)

    def zone_members(self) -> DataFrame:
        """Return the zone memberships, for jobs that replan the join in each batch."""
        return get_memberships(self.zone_entries())

    def append(
        self, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write the stream in append mode (each row once, when final) and return the output."""
        return self.publish(lambda: df, AppendTable(self.output_path), settings)

    def update(
        self,
        df: DataFrame,
        key: Sequence[str],
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the stream in update mode and return the latest row for each ``key``."""
        return self.publish(lambda: df, ChangeLog(self.output_path, key), settings)

    def publish(
        self,
        build_stream: Callable[[], DataFrame],
        output: StoredOutput,
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``build_stream()`` to ``output``, await termination and return the stored rows.

        The query is replanned and resumed if the zone map becomes too large to broadcast.
        """

        def start(df: DataFrame) -> StreamingQuery:
            return publish(
                df, output, self.checkpoint, self.deployment.trigger, settings
            )

        df = build_stream()
        self.wait_for(start(df), start_again=lambda: start(build_stream()))
        return output.read(self.spark, df.schema)

    def wait_for(
        self,
        query: StreamingQuery,
        start_again: Callable[[], StreamingQuery] | None = None,
    ) -> None:
        """Wait for the query to terminate, and raise its exception if it fails."""
        if self._watched:
            supervise_queries(
                [query], lambda current: self._watched.keep_up(current, start_again)
            )
        else:
            supervise_queries([query])
