"""Test for data loss from rate limits, partition lag, clock skew, unusual files or long output."""

import os
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kerbflow.jobs import JOBS
from kerbflow.operators import lookup
from kerbflow.operators.totals import Clock
from kerbflow.schemas import TIMESTAMP_TYPE_CREATE_TIME, ZONE_ENTRY_SCHEMA
from kerbflow.sinks.outputs import ConsoleOutput, OutputMode
from kerbflow.sources import topics, zone_file
from kerbflow.sources.topics import FolderSource, StartPosition
from kerbflow.sources.zone_file import read_zone_entries
from kerbflow.streaming.deployment import Deployment
from kerbflow.streaming.feeds.rehearsals import RateLimitedFeeds
from kerbflow.streaming.feeds.views import (
    FINAL_TOTAL_LATENESS,
    parse_published_total,
    build_zone_view,
)
from kerbflow.streaming.runner import publish, supervise_queries
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    create_isolated_session,
    side_by_side,
)
from tests.support.tables import (
    at,
    write_file_atomically,
    create_df,
    make_reading,
    record,
    write_tables,
)

# Number of lane 1 feeds that each job runs.
FEEDS = {
    "zone_display_feed": 1,
    "led_display_feed": 1,
    "carpark_total_feed": 1,
    "occupancy_app": 3,
    "broker_topic_delivery": 3,
}


def _write_one_file_per_partition(data_dir: Path) -> str:
    """Write 30 occupied readings, one per minute, round-robin across three partitions."""
    for partition in range(3):
        minutes = range(partition, 30, 3)
        records = [
            make_reading("a", 1, at(m))._replace(partition_no=partition)
            for m in minutes
        ]
        write_tables(data_dir, lane1_records=records)
    return write_tables(data_dir, zone_map_lines=[("a,1",)])


def _sum_published_totals(published_df) -> int:
    total_col = "total" if "total" in published_df.columns else parse_published_total()
    return published_df.agg(F.sum(total_col)).first()[0]


@pytest.fixture(scope="module")
def capped_sums(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("capped")

    def run_job(job):
        session = spark.newSession()
        data_dir = _write_one_file_per_partition(base_dir / job / "data")
        deployment = Deployment(f"{base_dir}/{job}/run", batch_cap=1)
        JOBS[job](session, data_dir, deployment)
        time.sleep(FINAL_TOTAL_LATENESS.total_seconds())
        # The job must keep its clock mode when batch_cap is removed, or this record would be late.
        write_tables(base_dir / job / "data", lane1_records=[record(None)])
        return _sum_published_totals(
            JOBS[job](session, data_dir, replace(deployment, batch_cap=None))
        )

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", FEEDS)
def test_rate_limited_feeds_process_every_record(request, capped_sums, job):
    assert capped_sums[request.node.name].result() == 30 * FEEDS[job]


@pytest.mark.parametrize("map_fits", [True, False])
def test_zone_map_broadcast_size_is_checked_once_across_batches(
    spark, tmp_path, monkeypatch, map_fits
):
    fits_broadcast_spy = Mock(wraps=lookup.fits_broadcast)
    combine_spy = Mock(wraps=lookup.combined_in_tasks)
    monkeypatch.setattr(lookup, "fits_broadcast", fits_broadcast_spy)
    monkeypatch.setattr(zone_file, "fits_broadcast", fits_broadcast_spy)
    monkeypatch.setattr(lookup, "combined_in_tasks", combine_spy)

    session = create_isolated_session(spark, {} if map_fits else LARGE_SCALE_CONF)
    data_dir = write_tables(
        tmp_path, zone_map_lines=[("a,7",), ("a,7",), ("b,",), (",8",), ("",)]
    )
    duplicate = make_reading("a", 1, at())
    edge_cases = [
        make_reading("b", 5, at()),
        make_reading("a", None, at()),
        make_reading(None, 1, at()),
        record(None),
    ]
    feeds = RateLimitedFeeds(session, data_dir)
    for batch in ([duplicate, duplicate], [], edge_cases):
        feeds.work_off(create_df(session, batch).coalesce(1))

    sums_df = feeds.published_sums()
    zone_display_df = sums_df.filter("feed = 'zone_display'").select(
        "delivery", "key", "occupancy_sum"
    )
    assert set(collect_sorted_rows(zone_display_df)) == {
        (1, "7", 4),
        (3, "7", None),
        (3, None, 5),
    }
    led_display_df = sums_df.filter("feed = 'led_display'").select(
        "delivery", "occupancy_sum", "batch_count"
    )
    assert collect_sorted_rows(led_display_df) == [(1, 2, 2), (3, 6, 2)]
    assert combine_spy.called != map_fits
    assert fits_broadcast_spy.call_count == 1


def test_rate_limited_windows_include_out_of_order_records(spark, tmp_path):
    data_dir = _write_one_file_per_partition(tmp_path)
    deployment = Deployment(batch_cap=1)
    sessions_df = JOBS["gateway_sessions_stream"](spark, data_dir, deployment)
    assert collect_sorted_rows(sessions_df) == [("gateway", at(), at(29), 30, 30)]
    occupancy_df = JOBS["zone_sliding_occupancy_stream"](spark, data_dir, deployment)
    assert_results_equal(
        occupancy_df, run_reference_query(data_dir, "zone_sliding_occupancy_stream")
    )
    assert occupancy_df.agg(F.sum("reading_count")).first()[0] == 3 * 30


def test_future_producer_timestamp_does_not_stall_feed(spark, tmp_path):
    # Simulate a producer whose clock is years ahead.
    future_reading = make_reading("a", 1, at(days=9999))._replace(
        timestamp_type=TIMESTAMP_TYPE_CREATE_TIME
    )
    deployment = Deployment(f"{tmp_path}/run")
    for sent_count, reading in enumerate(
        [make_reading("a", 1, at()), future_reading, make_reading("a", 1, at(1))],
        start=1,
    ):
        data_dir = write_tables(tmp_path / "data", lane1_records=[reading])
        assert (
            _sum_published_totals(JOBS["led_display_feed"](spark, data_dir, deployment))
            == sent_count
        )
    with pytest.raises(ValueError, match="wall clock"):
        JOBS["total_feed_backfill"](spark, data_dir, deployment)
    with pytest.raises(ValueError, match="wall clock"):
        JOBS["led_display_feed"](
            spark, data_dir, replace(deployment, clock=Clock.ARRIVAL)
        )


@pytest.mark.parametrize("most_named_files", [10, 0])
def test_new_file_is_read_regardless_of_modification_time(
    spark, tmp_path, monkeypatch, most_named_files
):
    monkeypatch.setattr(topics, "_MOST_NAMED_FILES", most_named_files)
    data_path = tmp_path / "the data"
    deployment = Deployment(f"{tmp_path}/run", start=StartPosition.NEWEST)
    data_dir = write_tables(data_path, lane1_records=[make_reading("a", 100, at())])
    assert JOBS["led_display_feed"](spark, data_dir, deployment).isEmpty()
    write_tables(data_path, lane1_records=[make_reading("a", 1, at())])
    for file in data_path.glob("lane1_records.parquet/*"):
        os.utime(file, (time.time() - 3600,) * 2)
    assert (
        _sum_published_totals(JOBS["led_display_feed"](spark, data_dir, deployment))
        == 1
    )


def test_both_zone_file_readers_handle_malformed_lines_consistently(spark, tmp_path):
    lines = [
        "g,1" + "," * 25_000,
        "\t",
        "  ",
        '"h,i","2",x',
        'j,3,"never closed',
        "k" * 70_000,
    ]
    data_dir = write_tables(tmp_path, zone_map_lines=[(line,) for line in lines])
    expected = [("\t", None), ("g", 1), ("h,i", 2), ("j", 3), ("k" * 70_000, None)]
    assert collect_sorted_rows(JOBS["zone_map_load"](spark, data_dir)) == expected
    assert collect_sorted_rows(read_zone_entries(spark, data_dir)) == expected


def test_console_sink_prints_every_zone(spark, tmp_path):
    write_file_atomically(
        tmp_path / "lane", [make_reading(f"s{zone}", 1, at()) for zone in range(21)]
    )
    entries_df = create_df(
        spark, [(f"s{zone}", zone) for zone in range(21)], ZONE_ENTRY_SCHEMA
    )
    zone_view = build_zone_view(
        FolderSource(f"{tmp_path}/lane", StartPosition.EARLIEST).stream(spark),
        entries_df,
    )

    # The JVM has its own output stream, which a query's thread inherits when it starts.
    console = spark._jvm.scala.Console
    original_stream = console.out()
    capture_stream = spark._jvm.java.io.PrintStream(f"{tmp_path}/screen")
    set_output = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$").setOutDirect
    set_output(capture_stream)
    try:
        supervise_queries(
            [
                publish(
                    zone_view.records(),
                    ConsoleOutput(OutputMode.UPDATE),
                    f"{tmp_path}/run",
                )
            ]
        )
    finally:
        set_output(original_stream)
        capture_stream.close()
    assert (tmp_path / "screen").read_text().count('"zoneOccupancy":1}') == 21
