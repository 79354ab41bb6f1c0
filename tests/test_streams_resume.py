"""Test that stream output is unaffected by batch boundaries, restarts and crashes."""

from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from kerbflow.jobs import JOBS
from kerbflow.schemas import BROKER_RECORD_SCHEMA, TABLE_SCHEMAS
from kerbflow.streaming.deployment import Deployment, StreamRun
from kerbflow.streaming.tables.feed_history import FeedHistory, stream_external_records
from kerbflow.streaming.tables.quarantine import MessageQuarantine
from tests.support.awkward import awkward_tables
from tests.support.comparing import run_reference_query, collect_sorted_rows
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    create_isolated_session,
    side_by_side,
)
from tests.support.tables import Record, write_tables

ORDER_DEPENDENT_JOBS = [
    "zone_display_feed",
    "led_display_feed",
    "carpark_total_feed",
    "slot_change_stream",
    "overstay_alerts_stream",
    "silent_sensor_alerts_stream",
    "zone_full_alerts_stream",
]
ORDER_INDEPENDENT_JOBS = [
    "readings_with_zone",
    "readings_archive",
    "message_quarantine",
    "slot_status_upsert",
    "zone_vacancies_stream",
    "feed_history_store",
    "zone_sliding_occupancy_stream",
    "gateway_sessions_stream",
    "restamped_totals_stream",
    "archive_retention",
]
RECORD_TABLES = [
    table for table, schema in TABLE_SCHEMAS.items() if schema == BROKER_RECORD_SCHEMA
]

# Cumulative fraction of each table available to each run. One batch has only a record or two.
SPLIT_FRACTIONS = (0, 0.3, 0.3004, 0.55, 1)


def _order_records_for_job(records: list[Record], job: str) -> list[Record]:
    if job in ORDER_INDEPENDENT_JOBS:
        return Random(5).sample(records, len(records))
    return sorted(records, key=Record.arrival)


def _delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch writes its output."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")

    def run_with_restarts(job):
        tables = awkward_tables()
        records_by_table = {
            table: _order_records_for_job(tables[table], job) for table in RECORD_TABLES
        }
        data_dir = write_tables(
            root / job / "data", zone_map_lines=tables["zone_map_lines"]
        )
        deployment = Deployment(folder=str(root / job / "run"))
        for start, end in pairwise(SPLIT_FRACTIONS):
            batch = {
                table: rows[int(start * len(rows)) : int(end * len(rows))]
                for table, rows in records_by_table.items()
            }
            write_tables(Path(data_dir), **batch)
            # In the last run, the zone map exceeds the broadcast threshold and the batch has hot keys.
            session = create_isolated_session(
                spark, LARGE_SCALE_CONF if end == SPLIT_FRACTIONS[-1] else {}
            )
            result_df = JOBS[job](session, data_dir, deployment)
            if end == SPLIT_FRACTIONS[-2]:
                _delete_last_commit(root / job / "run" / "checkpoint")
        return result_df.toArrow()

    with side_by_side(request, run_with_restarts) as futures:
        yield futures


def test_each_slot_message_is_accepted_or_quarantined_with_raw_payload(
    spark, awkward_dir
):
    run = StreamRun(spark, awkward_dir, "quarantine", Deployment())
    job = MessageQuarantine(run)
    job.consume(run.lanes([2]))
    key_columns = ("partition_no", "record_offset")
    accepted = collect_sorted_rows(job.accepted.rows().select(*key_columns))
    quarantined = collect_sorted_rows(
        job.quarantined.read().select(*key_columns, "record_value")
    )
    source_payloads = {
        row.arrival()[1:]: row.record_value for row in awkward_tables()["lane2_records"]
    }
    assert sorted(accepted + [row[:2] for row in quarantined]) == sorted(
        source_payloads
    )
    assert all(source_payloads[row[:2]] == row[2] for row in quarantined)


def test_incomplete_reports_are_quarantined_with_raw_payload(spark, awkward_dir):
    run = StreamRun(spark, awkward_dir, "history", Deployment())
    job = FeedHistory(run)
    job.consume(stream_external_records(run))
    key_columns = ["partition_no", "record_offset"]
    complete_keys = set(
        collect_sorted_rows(
            run_reference_query(awkward_dir, "complete_reports").select(key_columns)
        )
    )
    assert collect_sorted_rows(
        job.quarantined.read().select(*key_columns, "record_value")
    ) == sorted(
        (*row.arrival()[1:], row.record_value)
        for row in awkward_tables()["feed_records"]
        if row.arrival()[1:] not in complete_keys
    )
