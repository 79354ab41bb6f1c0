"""Test that stored tables write batches idempotently, recover from crashes and delete only their own files."""

from datetime import date
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kerbflow.plans.quality.lateness import EventTimeTotalsTable, compute_batch_lags
from kerbflow.plans.zones.stored_map import ZoneMapTable
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sinks.batches import (
    BatchLog,
    LatestRowsTable,
    CompactingLog,
    SnapshotTable,
)
from kerbflow.sinks.upsert import open_date_partitioned_upsert_table
from kerbflow.sources.tables import read_lanes
from kerbflow.sources.zone_file import read_zone_file, read_memberships
from kerbflow.streaming.tables.archive import to_archive_rows, compact_archive
from tests.support.awkward import awkward_tables
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import get_physical_plan
from tests.support.tables import write_file_atomically, create_df

NUMBERS_SCHEMA = "number int"
DATED_SCHEMA = "key string, day date, version int"
MONDAY = date(2024, 5, 13)
TUESDAY = date(2024, 5, 14)


def _list_top_level_names(directory: Path, pattern: str) -> list[str]:
    return sorted(
        path.relative_to(directory).parts[0] for path in directory.glob(pattern)
    )


def _count_stored_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_batch_log_ignores_replayed_batches_and_uncommitted_attempts(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), NUMBERS_SCHEMA)
    write_file_atomically(
        tmp_path / "batch_id=1" / "attempt=crashed", [(99,)], NUMBERS_SCHEMA
    )
    assert collect_sorted_rows(log.rows()) == []
    for batch_id, number in [(0, 1), (0, 2), (1, 3)]:
        log.write(create_df(spark, [(number,)], NUMBERS_SCHEMA), batch_id)
    assert collect_sorted_rows(log.rows()) == [(1,), (3,)]
    assert collect_sorted_rows(log.rows(1)) == [(3,)]


def test_old_snapshots_are_removed_only_by_the_run_that_wrote_them(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA).write(
        create_df(spark, [(0,)], NUMBERS_SCHEMA)
    )
    write_file_atomically(
        tmp_path / "batch_id=1" / "attempt=crashed", [(99,)], NUMBERS_SCHEMA
    )
    resumed_table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA, grace=1)
    for number in range(1, 5):
        resumed_table.write(create_df(spark, [(number,)], NUMBERS_SCHEMA))
    assert _list_top_level_names(tmp_path, "*") == [
        "batch_id=0",
        "batch_id=1",
        "batch_id=3",
        "batch_id=4",
    ]
    assert _list_top_level_names(tmp_path / "batch_id=1", "*") == ["attempt=crashed"]
    assert collect_sorted_rows(resumed_table.newest()) == [(4,)]
    assert collect_sorted_rows(resumed_table.newest(before=4)) == [(3,)]


def test_upsert_writes_only_incoming_rows_to_their_date_partitions(spark, tmp_path):
    table = open_date_partitioned_upsert_table(
        spark, str(tmp_path), DATED_SCHEMA, ["key"], ["version"], "day"
    )
    table.write(
        create_df(
            spark,
            [("a", MONDAY, 1), ("b", TUESDAY, 5), ("c", TUESDAY, 1)],
            DATED_SCHEMA,
        )
    )
    table.write(create_df(spark, [("b", TUESDAY, 4)], DATED_SCHEMA))
    table.write(create_df(spark, [("c", TUESDAY, 2), ("c", TUESDAY, 3)], DATED_SCHEMA))
    table.write(create_df(spark, [], DATED_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        ("a", MONDAY, 1),
        ("b", TUESDAY, 5),
        ("c", TUESDAY, 3),
    ]
    assert _list_top_level_names(tmp_path, f"*/*/day={MONDAY}") == ["batch_id=0"]
    assert _count_stored_rows(tmp_path) == 5
    monday_df = table.read().filter(F.col("day") == MONDAY)
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(monday_df)


def test_log_compaction_bounds_write_amplification_and_directory_count(spark, tmp_path):
    log = LatestRowsTable(spark, str(tmp_path), "key int, number int", ["key"])
    rows_written = 0
    for batch_id in range(70):
        batch_df = create_df(
            spark, [(0, batch_id), (batch_id + 1, batch_id)], "key int, number int"
        )
        log.write(batch_df, batch_id)
        rows_written += _count_stored_rows(tmp_path / f"batch_id={batch_id}")
    assert collect_sorted_rows(log.read()) == [
        (0, 69),
        *[(number + 1, number) for number in range(70)],
    ]
    assert collect_sorted_rows(log.read(before=63))[0] == (0, 62)
    assert collect_sorted_rows(log.written_by(63)) == [(0, 63), (64, 63)]
    assert rows_written <= 2 * 140
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 7
    assert len(_list_top_level_names(tmp_path, "*")) <= 21


def test_batch_log_can_be_resumed_as_compacting_log(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), NUMBERS_SCHEMA)
    compacting_log = CompactingLog(spark, str(tmp_path), NUMBERS_SCHEMA, lambda df: df)
    for log, numbers in [(batch_log, range(9)), (compacting_log, range(9, 17))]:
        for number in numbers:
            log.write(create_df(spark, [(number,)], NUMBERS_SCHEMA))
        assert collect_sorted_rows(compacting_log.read()) == [
            (number,) for number in range(numbers.stop)
        ]
    assert len({Path(file).parent for file in compacting_log.read().inputFiles()}) == 10


def test_zone_map_merge_is_order_independent_and_export_round_trips(
    spark, awkward_dir, tmp_path
):
    edits = awkward_tables()["zone_map_edits"]
    shuffled_edits = Random(4).sample(edits, len(edits))
    zone_map = ZoneMapTable(spark, f"{tmp_path}/map")
    for batch in (shuffled_edits[:60], shuffled_edits[60:], shuffled_edits[:10]):
        zone_map.load(read_memberships(spark, awkward_dir))
        zone_map.merge(create_df(spark, batch, TABLE_SCHEMAS["zone_map_edits"]))
    assert_results_equal(
        zone_map.read(), run_reference_query(awkward_dir, "zone_map_merge")
    )

    zone_map.export(f"{tmp_path}/zones.csv")
    # An empty node ID in a zone file is read back as null.
    expected_df = zone_map.read().select(
        F.nullif("node_id", F.lit("")).alias("node_id"), "zone_id"
    )
    assert_results_equal(read_zone_file(spark, f"{tmp_path}/zones.csv"), expected_df)


def test_corrected_totals_are_unchanged_by_replayed_steps(spark, awkward_dir, tmp_path):
    lags_df = compute_batch_lags(read_lanes(spark, awkward_dir, [2]))
    totals = EventTimeTotalsTable(spark, str(tmp_path))
    for step in (
        totals.store_on_time,
        totals.correct,
        totals.correct,
        totals.store_on_time,
    ):
        step(lags_df)
    assert_results_equal(
        totals.corrections(), run_reference_query(awkward_dir, "late_total_corrections")
    )
    expected_df = lags_df.groupBy("event_time").agg(F.sum("total").alias("total"))
    assert_results_equal(totals.table.read().select("event_time", "total"), expected_df)


def test_compaction_preserves_all_rows_in_few_sorted_files(
    spark, awkward_dir, tmp_path
):
    fragmented_df = to_archive_rows(read_lanes(spark, awkward_dir)).repartition(20)
    assert_results_equal(
        compact_archive(fragmented_df, f"{tmp_path}/copy"),
        run_reference_query(awkward_dir, "readings_archive"),
    )
    for partition_dir in tmp_path.glob("copy/lane=*/arrival_date=*"):
        part_files = list(partition_dir.glob("*.parquet"))
        assert 1 <= len(part_files) <= 3
        for part_file in part_files:
            node_ids = (
                pq.ParquetFile(part_file).read()["node_id"].drop_null().to_pylist()
            )
            assert all(previous <= current for previous, current in pairwise(node_ids))
