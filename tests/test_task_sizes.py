"""Test that task count scales with input size while task size stays bounded."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from kerbflow.jobs import JOBS
from kerbflow.operators.hot_keys import ROWS_PER_SLICE_CONF, ROWS_PER_TASK_CONF
from kerbflow.schemas import BROKER_RECORD_SCHEMA
from kerbflow.session import STREAM_SPLIT_BYTES_CONF
from kerbflow.streaming.deployment import Deployment
from tests.support.comparing import assert_results_equal, run_reference_query
from tests.support.sessions import get_physical_plan, create_isolated_session
from tests.support.tables import create_arrow_table, at, make_reading, write_tables


def _lane(count: int) -> list:
    """Generate readings with distinct delays, half of them from a single sensor."""
    return [
        make_reading(
            f"s{n % 40 * (n % 2)}",
            n % 3 % 2,
            at(seconds=n),
            at(seconds=n, milliseconds=n),
        )
        for n in range(count)
    ]


def _get_shuffle_partition_counts(plan: str, *columns: str) -> set[int]:
    """Return the partition counts of the shuffles keyed on exactly these columns."""
    keys_pattern = "".join(rf"{name}#\w+, " for name in columns)
    return set(map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)))


@pytest.mark.parametrize(
    ("job", "count"),
    [("zone_totals_as_of", 600), ("zone_totals_as_of", 900), ("parking_stays", 600)],
)
def test_sort_partitions_scale_with_reading_count(spark, tmp_path, job, count):
    session = create_isolated_session(
        spark, {ROWS_PER_SLICE_CONF: "64", ROWS_PER_TASK_CONF: "50"}
    )
    data_dir = write_tables(
        tmp_path, lane1_records=_lane(count), zone_map_lines=[("s0,1",), ("s1,2",)]
    )
    result_df = JOBS[job](session, data_dir)
    assert count // 50 in _get_shuffle_partition_counts(
        get_physical_plan(result_df), "node_id", "slice_no"
    )
    assert_results_equal(result_df, run_reference_query(data_dir, job))


@pytest.mark.parametrize("count", [600, 900])
def test_ranking_partitions_scale_with_distinct_delay_count(spark, tmp_path, count):
    session = create_isolated_session(
        spark, {ROWS_PER_SLICE_CONF: "64", ROWS_PER_TASK_CONF: "50"}
    )
    data_dir = write_tables(tmp_path, lane1_records=_lane(count))
    report_df = JOBS["gateway_clock_report"](session, data_dir)
    assert count // 50 in _get_shuffle_partition_counts(
        get_physical_plan(report_df), "group", "band"
    )
    assert_results_equal(
        report_df, run_reference_query(data_dir, "gateway_clock_report")
    )


def _count_rows_per_file(
    spark: SparkSession, base_dir: Path, job: str, table: str
) -> list[int]:
    """Run a job on a backlog that Spark would read in one task and return each output file's row count."""
    conf = {STREAM_SPLIT_BYTES_CONF: "16k", "spark.sql.files.minPartitionNum": "1"}
    data_dir = write_tables(base_dir / "data")
    backlog = create_arrow_table(_lane(2000), BROKER_RECORD_SCHEMA)
    pq.write_table(
        backlog, f"{data_dir}/lane1_records.parquet/all.parquet", row_group_size=100
    )
    result_df = JOBS[job](
        create_isolated_session(spark, conf), data_dir, Deployment(f"{base_dir}/job")
    )
    assert_results_equal(result_df, run_reference_query(data_dir, job))
    return [
        pq.read_metadata(file).num_rows
        for file in (base_dir / "job" / table).rglob("*.parquet")
    ]


def test_quarantine_processes_backlog_in_small_partitions(spark, tmp_path):
    row_counts = _count_rows_per_file(spark, tmp_path, "message_quarantine", "accepted")
    assert sum(row_counts) == 2000
    assert max(row_counts) <= 600


def test_archive_sorts_backlog_in_small_partitions(spark, tmp_path):
    row_counts = _count_rows_per_file(spark, tmp_path, "readings_archive", "output")
    assert sum(row_counts) == 2000
    assert max(row_counts) <= 600


@pytest.mark.parametrize("days", [3, 12])
def test_archive_writes_first_date_partitions_without_sorting(spark, tmp_path, days):
    arrivals = [at(days=-(n % days), seconds=n) for n in range(60)]
    data_dir = write_tables(tmp_path / "data")
    backlog = create_arrow_table(
        [make_reading("s1", 1, arrival) for arrival in arrivals], BROKER_RECORD_SCHEMA
    )
    pq.write_table(backlog, f"{data_dir}/lane1_records.parquet/all.parquet")
    result_df = JOBS["readings_archive"](
        spark.newSession(), data_dir, Deployment(f"{tmp_path}/job")
    )
    assert_results_equal(result_df, run_reference_query(data_dir, "readings_archive"))

    # The file sink's metadata log lists a task's files in the order they were opened.
    metadata_log = (tmp_path / "job" / "output" / "_spark_metadata" / "0").read_text()
    partition_dates = re.findall(r"arrival_date=([\d-]+)", metadata_log)
    assert partition_dates[:3] == [str(arrival.date()) for arrival in arrivals[:3]]
