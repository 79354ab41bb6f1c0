"""Test, batch by batch, when streams emit results and which records they drop."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kerbflow.jobs import JOBS
from kerbflow.operators.hot_keys import ROWS_PER_SLICE_CONF
from kerbflow.sources.topics import StartPosition
from kerbflow.streaming.alerts.silences import SilenceAlerts
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.windows import lane_disagreement
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import create_isolated_session
from tests.support.tables import at, make_reading, record, write_tables


@pytest.fixture
def resume(spark, tmp_path):
    """Return a function that appends input rows, resumes a job from its checkpoint and collects all output."""

    def resume_job(
        job, start=StartPosition.EARLIEST, lateness=TRIAL_DEPLOYMENT.lateness, **tables
    ):
        deployment = Deployment(
            folder=str(tmp_path / "run"), start=start, lateness=lateness
        )
        return collect_sorted_rows(
            JOBS[job](spark, write_tables(tmp_path / "data", **tables), deployment)
        )

    return resume_job


def test_total_is_finalised_after_10ms_watermark_and_ignores_late_records(resume):
    def run_batch(*records):
        return resume("zone_totals_by_event_time", lane2_records=records)

    resume("zone_totals_by_event_time", zone_map_lines=[("a,3",)])
    before_threshold = at(milliseconds=9)
    at_threshold = at(milliseconds=10)
    assert (
        run_batch(make_reading("a", 1, at()), make_reading("a", 0, before_threshold))
        == []
    )
    assert run_batch(
        make_reading("a", 1, at()), make_reading("a", "err", at_threshold)
    ) == [(at(), 3, 2)]
    assert run_batch(make_reading("a", 1, at()), make_reading("a", 1, at(1))) == [
        (at(), 3, 2),
        (before_threshold, 3, 0),
        (at_threshold, 3, None),
    ]


def test_each_fast_lane_has_independent_watermark(resume):
    job = "event_time_total_feeds"
    resume(
        job,
        lane2_records=[make_reading("a", 1, at(60))],
        lane3_records=[make_reading("a", 1, at())],
    )
    second_batch = [make_reading("b", 1, at()), make_reading("b", 1, at(1))]
    assert resume(job, lane2_records=second_batch, lane3_records=second_batch) == [
        (
            3,
            "1",
            '{"carparkID":1,"event-time":"2024-05-14T22:00:00.000Z","slotOccupancy":2}',
        )
    ]


def test_longer_allowed_lateness_includes_late_records_in_total(resume):
    def run_batch(*minutes):
        records = [make_reading("a", 1, at(minute)) for minute in minutes]
        job = "event_time_total_feeds"
        published = resume(job, lateness=timedelta(minutes=5), lane2_records=records)
        return [json.loads(value)["slotOccupancy"] for _, _, value in published]

    assert run_batch(0, 4) == []
    assert run_batch(0, 5) == [2]


def test_backlog_is_skipped_only_on_first_start(resume):
    def run_batch(*records):
        return [
            row[2]
            for row in resume(
                "led_display_feed", StartPosition.NEWEST, lane1_records=records
            )
        ]

    assert run_batch(make_reading("a", 1, at(500))) == []
    # The second record is deliberately malformed.
    assert run_batch(make_reading("a", 1, at()), record("boot ok", at(1))) == [
        '{"nodeID":"80:7d:3a:f3:91:c0","text":" 1  "}',
        '{"nodeID":"80:7d:3a:f3:91:c0"}',
    ]


def test_backfill_recovers_totals_skipped_by_late_start(resume):
    def make_readings(*minutes):
        return [make_reading("a", 1, at(minute)) for minute in minutes]

    resume(
        "carpark_total_feed", StartPosition.NEWEST, lane1_records=make_readings(0, 1)
    )
    assert (
        len(
            resume(
                "carpark_total_feed",
                StartPosition.NEWEST,
                lane1_records=make_readings(1.5, 2, 3),
            )
        )
        == 2
    )
    backfill_rows = [
        (row[0], json.loads(row[2]), row[3]) for row in resume("total_feed_backfill")
    ]
    assert [
        (time, value["slotOccupancy"], action) for time, value, action in backfill_rows
    ] == [
        (at(1), 1, "insert"),
        (at(2), 2, "correct"),
    ]


def test_standalone_backfill_compares_against_feed_started_halfway(spark, tmp_path):
    flags_by_minute = {0: 1, 1: 0, 2: 1, 2.5: 1, 3: 1, 4: 1}
    records = [
        make_reading("a", flag, at(minute)) for minute, flag in flags_by_minute.items()
    ]
    data_dir = write_tables(tmp_path, lane1_records=records)
    backfill_rows = collect_sorted_rows(JOBS["total_feed_backfill"](spark, data_dir))
    assert [
        (row[0], json.loads(row[2])["slotOccupancy"], row[3]) for row in backfill_rows
    ] == [
        (at(1), 1, "insert"),
        (at(2), 0, "insert"),
        (at(3), 2, "correct"),
    ]


def test_readings_are_deduplicated_across_batches(resume):
    first_batch = [make_reading("a", 1, at()), make_reading("a", 0, at())]
    assert resume("dedup_totals_stream", lane3_records=first_batch) == []
    second_batch = [
        make_reading("a", "01", at()),
        make_reading("b", 1, at(0.5)),
        make_reading("a", 1, at(2)),
    ]
    assert resume("dedup_totals_stream", lane3_records=second_batch) == [(at(), 3, 2)]


def test_lane_disagreement_is_emitted_once_regardless_of_arrival_order(resume):
    job = "lane_disagreement_stream"
    first_batch = {
        "lane2_records": [make_reading("a", 1, at())],
        "lane3_records": [make_reading("b", 1, at())],
    }
    assert resume(job, **first_batch) == []
    pairs = resume(
        job,
        lane2_records=[
            make_reading("b", 0, at(seconds=-30)),
            make_reading("b", 1, at()),
        ],
        lane3_records=[
            make_reading("a", 0, at(seconds=30)),
            make_reading("a", 0, at(seconds=30.001)),
        ],
    )
    assert [(pair[0], pair[4], pair[8]) for pair in pairs] == [("a", 1, 0), ("b", 0, 1)]


def test_hot_keys_in_later_batch_are_split_across_tasks_without_duplicate_pairs(
    spark, tmp_path, monkeypatch
):
    def make_readings(node_id, flag, count):
        return [make_reading(node_id, flag, at(1)) for _ in range(count)]

    def spy_on_join_sides(*args, original_join_sides=lane_disagreement.join_sides):
        *keyed_dfs, join_key = original_join_sides(*args)
        rows_per_key.extend(
            row["count"]
            for df in keyed_dfs
            for row in df.groupBy(join_key).count().collect()
        )
        return *keyed_dfs, join_key

    rows_per_key = []
    monkeypatch.setattr(lane_disagreement, "join_sides", spy_on_join_sides)
    session = create_isolated_session(spark, {ROWS_PER_SLICE_CONF: "50"})
    lane_paths = {
        f"lane{n}_records": f"{tmp_path}/data/lane{n}_records.parquet" for n in (2, 3)
    }
    batches = [
        (make_readings("b", 1, 1), make_readings("a", 0, 1)),
        (
            make_readings("a", 1, 600) + make_readings("b", 1, 120),
            make_readings("a", 0, 2) + make_readings("b", 0, 120),
        ),
    ]
    for lane2, lane3 in batches:
        data_dir = write_tables(
            tmp_path / "data", lane2_records=lane2, lane3_records=lane3
        )
        deployment = Deployment(f"{tmp_path}/run", addresses=lane_paths)
        pairs_df = JOBS["lane_disagreement_stream"](session, "unused", deployment)
        assert_results_equal(
            pairs_df, run_reference_query(data_dir, "lane_disagreement_stream")
        )
    assert max(rows_per_key) <= 100


def test_buffered_readings_are_evicted_once_both_lanes_advance(spark, tmp_path):
    for hour in range(8):
        # One sensor's clock is deliberately skewed years into the future.
        records = [
            make_reading("a", 1, at(hours=hour)),
            make_reading("b", 1, at(days=999), at(hours=hour)),
        ]
        data_dir = write_tables(tmp_path, lane2_records=records, lane3_records=records)
    run = StreamRun(spark, data_dir, "lanes", Deployment(batch_cap=1))
    job = lane_disagreement.LaneDisagreements(run)
    job.consume(run.lanes([2, 3]))
    buffered_rows = collect_sorted_rows(
        job.recent.read().filter("lane = 2").select("node_id", "broker_time")
    )
    assert buffered_rows == [
        (node_id, at(hours=hour)) for node_id in "ab" for hour in (6, 7)
    ]


def test_silence_alert_opens_during_outage_and_closes_on_next_reading(resume):
    job = "silent_sensor_alerts_stream"
    first_batch = [make_reading("a", 1, at()), make_reading("other", 1, at(5))]
    assert resume(job, zone_map_lines=[("a,1",)], lane1_records=first_batch) == []
    assert resume(job, lane1_records=[make_reading("other", 1, at(6))]) == [
        ("a", at(), None, 360)
    ]
    assert resume(job, lane1_records=[make_reading("a", 1, at(7))]) == [
        ("a", at(), at(7), 420)
    ]


def test_offline_sensor_is_logged_once(spark, tmp_path):
    write_tables(
        tmp_path, zone_map_lines=[("a,1",)], lane1_records=[make_reading("a", 1, at())]
    )
    for minute in (6, 7, 8):
        data_dir = write_tables(
            tmp_path, lane1_records=[make_reading("other", 1, at(minute))]
        )
    run = StreamRun(spark, data_dir, "silences", Deployment(batch_cap=1))
    job = SilenceAlerts(run, run.zone_members())
    assert collect_sorted_rows(job.consume(run.records("lane1_records"))) == [
        ("a", at(), None, 480)
    ]
    assert spark.read.parquet(job.reports.path).count() == 1


def test_overstay_alert_is_emitted_once_before_stay_ends(resume):
    def run_batch(*minutes):
        records = [make_reading("a", 1, at(minute)) for minute in minutes]
        return resume("overstay_alerts_stream", lane1_records=records)

    assert run_batch(0, 89.9) == []
    assert run_batch(90) == run_batch(91, 200) == [("a", at(), at(90), "gateway")]


def test_console_prints_each_batch_with_processing_time(spark, tmp_path, capsys):
    for flags in ([1, 1, 0], [40_000, "err"]):
        records = [make_reading("a", flag, at()) for flag in flags]
        data_dir = write_tables(tmp_path, lane1_records=records)
    start_time = datetime.now(UTC)
    [summary] = collect_sorted_rows(
        JOBS["console_total_monitor"](spark, data_dir, Deployment(batch_cap=1))
    )
    assert summary[:3] == (1, 40_002, 2)
    assert start_time < summary[3] < datetime.now(UTC)
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|1 ")
    ]
    assert sorted(int(line.split("|")[3]) for line in lines) == [2, 40_000]


def test_rate_limited_batches_process_entire_backlog(spark, awkward_dir):
    totals_df = JOBS["rate_capped_catchup"](spark, awkward_dir)
    assert_results_equal(
        totals_df.drop("batch_count"),
        run_reference_query(awkward_dir, "zone_pair_totals"),
    )
    assert totals_df.agg(F.max("batch_count")).first()[0] >= 3


def test_batch_size_does_not_exceed_limit(spark, tmp_path):
    records = [make_reading("a", 1, at(minute)) for minute in range(4)]
    data_dir = write_tables(tmp_path, lane1_records=records, zone_map_lines=[("a,7",)])
    totals_df = JOBS["rate_capped_catchup"](spark, data_dir, records_per_batch=1)
    assert collect_sorted_rows(totals_df) == [(7, 4, 4, 4)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("zone_display_feed", {}),
        ("dedup_totals_stream", {"operatorId": "1"}),
    ],
)
def test_state_is_evicted_after_watermark_passes(spark, resume, tmp_path, job, options):
    write_tables(tmp_path / "data", zone_map_lines=[("a,1",)])
    for minutes in (range(200), [1001], [1001]):
        records = [make_reading("a", 1, at(minute)) for minute in minutes]
        resume(job, lane1_records=records, lane2_records=records, lane3_records=records)
    state_df = (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{tmp_path}/run/checkpoint")
    )
    assert 0 < state_df.count() <= 3
