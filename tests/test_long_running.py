"""Test the long-running jobs: the two-tier pipeline, progress logging and archive retention."""

import logging
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbflow.jobs import JOBS
from kerbflow.operators.totals import Clock
from kerbflow.streaming.deployment import Deployment, StreamRun
from kerbflow.streaming.feeds.monitoring import ProgressTable
from kerbflow.streaming.feeds.replays import build_app
from kerbflow.streaming.tables import retention
from kerbflow.streaming.tables.feed_history import FeedHistory
from kerbflow.streaming.tables.quarantine import MessageQuarantine
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import get_physical_plan
from tests.support.tables import (
    at,
    create_df,
    make_reading,
    record,
    make_report,
    write_tables,
)
from tests.support.waiting import wait_until

MIDNIGHT = at(hours=2)


def test_sensor_totals_take_precedence_and_correction_lowers_peak(spark, tmp_path):
    def ingest_and_collect(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return collect_sorted_rows(
            JOBS["sensors_to_history"](spark, data_dir, Deployment(f"{tmp_path}/run"))
        )

    readings = [
        make_reading("a", occupied, at(minute))
        for minute, occupied in enumerate([4, -1, 2])
    ]
    reports = [
        make_report(1, 50, at(1)),
        make_report(1, 8, at(2)),
        make_report(7, 90, at()),
        make_report(7, 10, at(30)),
    ]
    initial_rows = ingest_and_collect(lane1_records=readings, feed_records=reports)
    assert initial_rows == [(1, at(), 2, 8, 6), (7, at(), 2, 90, 50)]
    updates = {
        "lane1_records": [make_reading("a", 1, at(3))],
        "feed_records": [make_report(7, 4, at())],
    }
    assert ingest_and_collect(**updates) == [
        (1, at(), 3, 8, 14 / 3),
        (7, at(), 2, 10, 7),
    ]


def test_both_tiers_run_concurrently_in_live_mode(spark, tmp_path):
    session = spark.newSession()
    readings = [make_reading("a", 3, at()), make_reading("a", 1, at(1))]
    data_dir = write_tables(tmp_path / "data", lane1_records=readings)
    live_deployment = Deployment(f"{tmp_path}/run", "1 second", clock=Clock.ARRIVAL)

    def has_stored_total() -> bool:
        store_queries = [
            query for query in session.streams.active if "store" in query.name
        ]
        return any(
            progress.numInputRows
            for query in store_queries
            for progress in query.recentProgress
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["sensors_to_history"], session, data_dir, live_deployment
        )
        try:
            wait_until(lambda: future.done() or has_stored_total())
        finally:
            for query in session.streams.active:
                query.stop()
        assert collect_sorted_rows(future.result()) == [(1, at(), 1, 3, 3)]


def test_progress_log_records_metrics_for_each_input_batch(spark, awkward_dir):
    progress_df = JOBS["feed_progress_log"](spark, awkward_dir)
    assert_results_equal(
        progress_df.drop("busy_seconds"),
        run_reference_query(awkward_dir, "delivery_progress"),
    )
    assert progress_df.filter("busy_seconds > 0").count() == progress_df.count() > 0


def test_batch_is_logged_once_across_restarts(spark, tmp_path):
    for start_no, last_record in enumerate([make_reading("a", 1, at(1)), record(None)]):
        records = [make_reading("a", 1, at()), last_record]
        data_dir = write_tables(tmp_path / "data", lane2_records=records)
        app = build_app(
            StreamRun(spark, data_dir, "feeds", Deployment(f"{tmp_path}/run"))
        )
        progress_table = ProgressTable(spark, f"{tmp_path}/log", app.feeds([2]))
        app.run(
            app.feeds([2]),
            lambda *args: [progress_table.record(start_no, *args) for _ in range(2)],
        )
    columns = [
        "batch_no",
        "start_no",
        "input_count",
        "late_totals",
        "published_count",
        "open_count",
    ]
    logged_rows = collect_sorted_rows(progress_table.batches().select(columns))
    assert logged_rows == [(0, 0, 2, 0, 0, 2), (1, 0, 0, 0, 1, 1), (2, 1, 2, 1, 0, 1)]


@pytest.mark.parametrize("kind", [MessageQuarantine, FeedHistory])
def test_quarantine_compaction_preserves_all_records(spark, empty_dir, kind):
    job = kind(StreamRun(spark, empty_dir, "quarantine", Deployment()))
    records_df = create_df(spark, [record(None)]).withColumns(
        {"lane": F.lit(1), "is_own": F.lit(False)}
    )
    for batch_id in [*range(9), 8]:
        job.apply(job.decode(records_df), batch_id)
    quarantined_df = job.quarantined.read()
    assert quarantined_df.count() == 9
    assert len({Path(file).parent for file in quarantined_df.inputFiles()}) == 2


def _list_archived_dates(run_dir: Path) -> list[str]:
    return sorted(
        path.name[-2:] for path in run_dir.glob("readings/*/*/lane=*/arrival_date=*")
    )


def test_expired_partitions_are_summarised_and_deleted(spark, tmp_path):
    for occupied, arrival in [(1, at(5)), (7, at(9)), (1, MIDNIGHT), (0, at(1))]:
        data_dir = write_tables(
            tmp_path / "data", lane1_records=[make_reading("a", occupied, arrival)]
        )
    deployment = Deployment(f"{tmp_path}/run", batch_cap=1)
    assert collect_sorted_rows(
        retention.archive_retention(spark, data_dir, deployment)
    ) == [
        (1, "a", at(), "summary", 3, 1, 1, 1),
        (1, "a", MIDNIGHT, "readings", 1, 1, 0, 1),
    ]
    assert _list_archived_dates(tmp_path / "run") == ["15"]
    longer_retention_df = retention.archive_retention(spark, data_dir, keep_days=2)
    assert collect_sorted_rows(
        longer_retention_df.select("kept_as", "reading_count")
    ) == [("readings", 1), ("readings", 3)]


def test_partitions_from_previous_run_are_summarised_but_not_deleted(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "kerbflow"):
        for arrival in (at(), MIDNIGHT):
            data_dir = write_tables(
                tmp_path / "data", lane1_records=[make_reading("a", 1, arrival)]
            )
            hourly_df = retention.archive_retention(
                spark, data_dir, Deployment(f"{tmp_path}/run")
            )
    assert collect_sorted_rows(hourly_df.select("kept_as", "reading_count")) == [
        ("readings", 1),
        ("summary", 1),
    ]
    assert _list_archived_dates(tmp_path / "run") == ["14", "15"]
    assert "arrival_date=2024-05-14" in caplog.text


def test_nothing_is_deleted_if_summaries_are_incomplete(spark, tmp_path, monkeypatch):
    records = [
        make_reading("a", 1, at()),
        make_reading("b", 1, at()),
        make_reading("a", 1, MIDNIGHT),
    ]
    data_dir = write_tables(tmp_path / "data", lane1_records=records)
    run = StreamRun(spark, data_dir, "archive", Deployment(f"{tmp_path}/run"))
    archive = retention.RetainedArchive(run)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="miss"
    ):
        original_hourly_summaries = retention.hourly_summaries
        patch.setattr(
            retention,
            "hourly_summaries",
            lambda df: original_hourly_summaries(df).limit(1),
        )
        archive.consume(run.lanes())
    assert _list_archived_dates(tmp_path / "run") == ["14", "15"]
    assert collect_sorted_rows(archive.result().select("reading_count")) == [(1,)] * 3


def test_nothing_is_deleted_if_summary_has_wrong_lane(spark, tmp_path, monkeypatch):
    records = [make_reading("a", 1, at()), make_reading("a", 1, MIDNIGHT)]
    data_dir = write_tables(tmp_path / "data", lane1_records=records)
    original_hourly_summaries = retention.hourly_summaries
    monkeypatch.setattr(
        retention,
        "hourly_summaries",
        lambda df: original_hourly_summaries(df).withColumn("lane", F.lit(2)),
    )
    with pytest.raises(StreamingQueryException, match="miss"):
        retention.archive_retention(spark, data_dir, Deployment(f"{tmp_path}/run"))
    assert _list_archived_dates(tmp_path / "run") == ["14", "15"]


def test_expiry_avoids_cached_batch_and_uses_count_pushdown(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_first, plans = dataframe_cls.first, []

    def first_with_plan_capture(df):
        plans.append(get_physical_plan(df))
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", first_with_plan_capture)
    records = [make_reading("a", 1, at()), make_reading("a", 1, MIDNIGHT)]
    retention.archive_retention(spark, write_tables(tmp_path, lane1_records=records))
    assert not any("InMemoryTableScan" in plan for plan in plans)
    assert any("PushedAggregation: [COUNT(*)]" in plan for plan in plans)


@pytest.mark.parametrize(("keep_days", "newest_as"), [(0, "summary"), (1, "readings")])
def test_malformed_and_duplicate_readings_expire_normally(
    spark, tmp_path, keep_days, newest_as
):
    duplicate = make_reading("a", 1, at())
    before_epoch = at(days=-20_000)
    write_tables(tmp_path, lane1_records=[duplicate, record(None)])
    lane2_records = [
        make_reading(None, 0, before_epoch),
        make_reading("a", None, MIDNIGHT),
    ]
    data_dir = write_tables(
        tmp_path, lane1_records=[duplicate], lane2_records=lane2_records
    )
    assert collect_sorted_rows(
        retention.archive_retention(spark, data_dir, keep_days=keep_days)
    ) == [
        (1, "a", at(), "summary", 2, 2, 0, 1),
        (1, None, at(), "summary", 1, 0, 0, None),
        (2, "a", MIDNIGHT, newest_as, 1, 0, 0, None),
        (2, None, before_epoch, "summary", 1, 0, 1, 0),
    ]
