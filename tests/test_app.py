"""Tests for the application's CLI, output routing, startup, failures and zone map reloads."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.operators.lookup import BROADCAST_BYTES_CONF
from kerbflow.operators.totals import Clock
from kerbflow.sinks.outputs import ConsoleOutput, KafkaOutput, OutputMode
from kerbflow.sources.topics import KafkaTopic, open_source
from kerbflow.streaming.deployment import Deployment
from kerbflow.streaming.feeds import views
from kerbflow.streaming.feeds.app import OccupancyApp, main
from kerbflow.streaming.feeds.config import LANE_TOPICS, parse_arguments
from kerbflow.streaming.feeds.replays import broker_topic_delivery
from kerbflow.streaming.feeds.single import readings_with_zone
from kerbflow.streaming.progress import ProgressLogListener
from kerbflow.streaming.runner import supervise_queries
from kerbflow.streaming.tables.vacancies import zone_vacancies_stream
from tests.support.brokers import KAFKA_RECORD_SCHEMA, mock_kafka
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import create_isolated_session
from tests.support.tables import at, write_file_atomically, create_df, make_reading
from tests.support.waiting import wait_until

LARGE_ZONE_MAP = "a,333\n" + "".join(f"s{i},4\n" for i in range(100))


def _replace_zone_file(site: Path, text: str) -> None:
    (site / "zones.new").write_text(text)
    (site / "zones.new").replace(site / "zones.csv")


@pytest.fixture
def site(tmp_path) -> Path:
    """Create a directory with a zone file and two minutes of one sensor's data per local lane."""
    _replace_zone_file(tmp_path, "a,1\n")
    for topic in LANE_TOPICS.values():
        write_file_atomically(
            tmp_path / "local" / topic,
            [make_reading("a", 1, at()), make_reading("a", 1, at(1))],
        )
    return tmp_path


def _app(spark, site: Path, *extra_args: str) -> OccupancyApp:
    path_args = [
        f"--local-cluster={site}/local",
        f"--analytics-cluster={site}/analytics",
        f"--checkpoint-root={site}/checkpoints",
        f"--zone-file={site}/zones.csv",
    ]
    timing_args = [
        "1 second",
        "2 seconds",
        "--lane1-trigger=1 second",
        "--start=earliest",
    ]
    return OccupancyApp(
        spark,
        parse_arguments([*timing_args, "--clock=arrival", *path_args, *extra_args]),
    )


@pytest.mark.parametrize("arguments", [[], ["12 seconds"]])
def test_missing_arguments_print_usage_and_exit_with_status_1(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 1
    assert "usage: kerbflow" in capsys.readouterr().err


def test_routes_zone_totals_to_local_cluster_and_other_feeds_to_analytics(spark):
    cluster_args = [
        "--local-cluster=kafka://near:1,near:2",
        "--analytics-cluster=kafka://far:3?kafka.security.protocol=SSL",
    ]
    config = parse_arguments(
        ["12 seconds", "6 seconds", *cluster_args, "--total-3=console"]
    )
    assert config.triggers == {1: "1 minute", 2: "12 seconds", 3: "6 seconds"}
    assert open_source(config.lanes[2], config.start, cap=200).options() == {
        "kafka.bootstrap.servers": "near:1,near:2",
        "subscribe": "bay-readings-2",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "200",
    }
    app = OccupancyApp(spark, config)
    ssl_options = {"kafka.security.protocol": "SSL"}
    assert [app.output(feed) for feed in app.feeds()] == [
        KafkaOutput(KafkaTopic("near:1,near:2", "zone-display"), OutputMode.UPDATE),
        KafkaOutput(
            KafkaTopic("far:3", "board-display", ssl_options), OutputMode.UPDATE
        ),
        KafkaOutput(KafkaTopic("far:3", "site-totals", ssl_options), OutputMode.APPEND),
        KafkaOutput(
            KafkaTopic("far:3", "site-totals-2", ssl_options), OutputMode.APPEND
        ),
        ConsoleOutput(OutputMode.APPEND),
    ]


def test_kafka_address_requires_topic():
    with pytest.raises(ValueError, match="host:port/topic"):
        open_source("kafka://near:1")


def test_kafka_connector_delivers_records_to_expected_topics(spark, site, monkeypatch):
    mock_kafka(monkeypatch, site)
    for lane, topic in LANE_TOPICS.items():
        readings = [make_reading("a", lane, at(minute)) for minute in (0, 1)]
        rows = [
            (b"gw", r.record_value, topic, 0, r.record_offset, r.broker_time, 1)
            for r in readings
        ]
        write_file_atomically(site / "near" / topic, rows, KAFKA_RECORD_SCHEMA)
    addresses = {
        f"lane{n}_records": f"kafka://near:1/{topic}"
        for n, topic in LANE_TOPICS.items()
    }
    deployment = Deployment(
        addresses=addresses, zone_file=f"{site}/zones.csv", clock=Clock.ARRIVAL
    )
    clusters = {"local": "kafka://near:1", "analytics": "kafka://far:2"}

    delivered = collect_sorted_rows(
        broker_topic_delivery(spark, str(site), deployment, clusters)
    )

    board_id = "80:7d:3a:f3:91:c0"
    times = [f'"2024-05-14T22:0{minute}:00.000Z"' for minute in range(3)]
    assert [row[1:] for row in delivered] == [
        *[("board-display", board_id, f'{{"nodeID":"{board_id}","text":" 1  "}}')] * 2,
        (
            "site-totals",
            "1",
            f'{{"carparkID":1,"processing-time":{times[1]},"slotOccupancy":1}}',
        ),
        (
            "site-totals-2",
            "1",
            f'{{"carparkID":1,"event-time":{times[0]},"slotOccupancy":2}}',
        ),
        (
            "site-totals-3",
            "1",
            f'{{"carparkID":1,"event-time":{times[0]},"slotOccupancy":3}}',
        ),
        (
            "zone-display",
            "1",
            f'{{"processing-time":{times[1]},"zoneID":1,"zoneOccupancy":1}}',
        ),
        (
            "zone-display",
            "1",
            f'{{"processing-time":{times[2]},"zoneID":1,"zoneOccupancy":1}}',
        ),
    ]
    assert (site / "near" / "zone-display").exists()
    assert len(list((site / "far").iterdir())) == 4


def test_restart_does_not_republish_and_logs_late_data(spark, site, capsys, caplog):
    app = _app(spark, site, "--catch-up")
    app.run()
    first_run_rows = [collect_sorted_rows(app.published(feed)) for feed in app.feeds()]
    assert list(map(len, first_run_rows)) == [2, 2, 1, 1, 1]
    stdout = capsys.readouterr().out
    assert stdout.count("Schema of") == 5
    assert all(
        field in stdout for field in ("zoneOccupancy", "text: string", "event-time")
    )

    write_file_atomically(
        site / "local" / LANE_TOPICS[2], [make_reading("a", 1, at(), arrival=at(9))]
    )
    listener = ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        with caplog.at_level(logging.INFO, "kerbflow"):
            app.run()
            wait_until(lambda: "1 partial totals dropped as late" in caplog.text)
    finally:
        spark.streams.removeListener(listener)
    assert [
        collect_sorted_rows(app.published(feed)) for feed in app.feeds()
    ] == first_run_rows


def test_wall_clock_total_is_finalized_by_batch_five_seconds_later(spark, site):
    app = _app(spark, site, "--catch-up", "--clock=wall")
    [feed] = [feed for feed in app.feeds() if feed.name == "total_1"]
    start_time = datetime.now(UTC)
    supervise_queries([app.start(feed)])
    end_time = datetime.now(UTC)
    assert collect_sorted_rows(app.published(feed)) == []

    time.sleep(views.FINAL_TOTAL_LATENESS.total_seconds())
    write_file_atomically(
        site / "local" / LANE_TOPICS[1], [make_reading("a", 1, at(2))]
    )
    supervise_queries([app.start(feed)])
    [(total_time, total)] = collect_sorted_rows(
        app.published(feed).select("total_time", views.parse_published_total())
    )
    assert start_time < total_time < end_time
    assert total == 2


def test_live_feed_failure_stops_other_feeds(spark, site):
    # Use an invalid Parquet file, because a malformed message would not fail the feed.
    (site / "local" / LANE_TOPICS[2] / "broken.parquet").write_text("not a table")
    session = create_isolated_session(spark, {})
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        _app(session, site).run()
    assert session.streams.active == []


def test_live_feeds_reload_zone_file_even_above_broadcast_limit(spark, site):
    session = create_isolated_session(spark, {BROADCAST_BYTES_CONF: "500"})
    app = _app(session, site)

    def collect_zone_totals() -> list[tuple]:
        published_df = app.published(app.feeds()[0])
        return collect_sorted_rows(
            published_df.select("total_time", "key", views.parse_published_total())
        )

    def send_reading_and_wait(minute: int) -> None:
        write_file_atomically(
            site / "local" / LANE_TOPICS[1], [make_reading("a", 1, at(minute))]
        )
        wait_until(lambda: len(collect_zone_totals()) == minute + 1)

    def get_active_run_ids() -> set[str]:
        return {query.runId for query in session.streams.active}

    with ThreadPoolExecutor() as pool:
        future = pool.submit(app.run)
        try:
            wait_until(
                lambda: len(get_active_run_ids()) == 5
                and len(collect_zone_totals()) == 2
            )
            first_run_ids = get_active_run_ids()
            _replace_zone_file(site, "b,1\na,22\n")
            wait_until(
                lambda: collect_sorted_rows(app.zone_file.entries.select("*"))
                == [("a", 22), ("b", 1)]
            )
            send_reading_and_wait(2)
            assert get_active_run_ids() == first_run_ids

            _replace_zone_file(site, LARGE_ZONE_MAP)
            wait_until(lambda: get_active_run_ids() - first_run_ids)
            send_reading_and_wait(3)
            second_run_ids = get_active_run_ids()
            assert len(second_run_ids) == 5 and len(second_run_ids & first_run_ids) == 4

            _replace_zone_file(site, LARGE_ZONE_MAP.replace("333", "4444"))
            wait_until(lambda: app.zone_file.entries.filter("zone_id = 4444").count())
            send_reading_and_wait(4)
            assert get_active_run_ids() == second_run_ids
        finally:
            for query in session.streams.active:
                query.stop()
        future.result()
    zones = ["1", "1", "22", "333", "4444"]
    assert collect_zone_totals() == [
        (at(minute), zone, 1) for minute, zone in enumerate(zones, start=1)
    ]


@pytest.mark.parametrize(
    ("job", "starts", "zones"),
    [(readings_with_zone, 2, [1, 1, 333]), (zone_vacancies_stream, 1, [4, 333])],
)
def test_single_live_job_handles_zone_map_exceeding_broadcast_limit(
    spark, site, monkeypatch, job, starts, zones
):
    session = create_isolated_session(spark, {BROADCAST_BYTES_CONF: "500"})
    lane_dir = site / "local" / LANE_TOPICS[1]
    deployment = Deployment(
        f"{site}/job", "1 second", {"lane1_records": str(lane_dir)}, f"{site}/zones.csv"
    )
    refresh_calls, run_ids = [], set()

    def spy_refresh_table(
        table: str, original_refresh=session.catalog.refreshTable
    ) -> None:
        refresh_calls.append(original_refresh(table))

    def has_processed_batch(num_rows: int) -> bool:
        queries = session.streams.active
        run_ids.update(query.runId for query in queries)
        return any(
            batch.numInputRows == num_rows
            for q in queries
            for batch in q.recentProgress
        )

    monkeypatch.setattr(session.catalog, "refreshTable", spy_refresh_table)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, session, str(site), deployment)
        try:
            wait_until(lambda: has_processed_batch(2))
            _replace_zone_file(site, LARGE_ZONE_MAP)
            wait_until(lambda: refresh_calls)
            write_file_atomically(lane_dir, [make_reading("a", 1, at(2))])
            wait_until(lambda: has_processed_batch(1))
        finally:
            for query in session.streams.active:
                query.stop()
        assert [
            zone for (zone,) in collect_sorted_rows(future.result().select("zone_id"))
        ] == zones
    assert len(run_ids) == starts


def test_app_defaults_to_wall_clock_and_rejects_batch_cap_with_arrival_clock():
    assert (
        parse_arguments(["1 second", "1 second", "--batch-cap=5"]).clock == Clock.WALL
    )
    with pytest.raises(ValueError, match="needs the wall clock"):
        parse_arguments(["1 second", "1 second", "--batch-cap=5", "--clock=arrival"])
    with pytest.raises(ValueError, match="needs the wall clock"):
        Deployment(batch_cap=5, clock=Clock.ARRIVAL)


def test_all_feeds_match_published_schemas(spark, site):
    empty_df = create_df(spark, [])
    schemas = [feed.view(empty_df).rows().schema for feed in _app(spark, site).feeds()]
    assert [schema.simpleString() for schema in schemas] == [
        "struct<processing-time:timestamp,zoneID:int,zoneOccupancy:int>",
        "struct<nodeID:string,text:string>",
        "struct<carparkID:int,processing-time:timestamp,slotOccupancy:int>",
        *["struct<carparkID:int,event-time:timestamp,slotOccupancy:int>"] * 2,
    ]
