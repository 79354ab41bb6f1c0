"""Test the single-job CLI and the directories that jobs write to."""

from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from kerbflow import run
from kerbflow.jobs import JOBS
from kerbflow.session import overridden
from kerbflow.sources.topics import StartPosition
from kerbflow.streaming.deployment import Deployment
from kerbflow.workspace import get_shared_dir
from tests.support.comparing import assert_results_equal, run_reference_query


def test_job_writes_result_to_output_path(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        run, "build_session", lambda name: nullcontext(spark.newSession())
    )
    run.main(["zone_map_audit", awkward_dir, f"--output={tmp_path}/result"])
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_reference_query(awkward_dir, "zone_map_audit"),
    )


def test_live_job_starts_at_latest_offset_and_triggers_every_minute():
    options = ["--live", "--folder=state", "--source=lane1_records=kafka://near:1/bays"]
    args = run.parse_arguments(["carpark_total_feed", "tables", *options])
    addresses = {"lane1_records": "kafka://near:1/bays"}
    assert args.deployment == Deployment(
        "state", "1 minute", addresses, start=StartPosition.NEWEST
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["parking_stays", "tables", "--folder=state"], "takes none of the options"),
        (["carpark_total_feed", "tables", "--live"], "--live needs --folder"),
        (
            ["carpark_total_feed", "tables", "--source=lane9=x"],
            "expected TABLE=ADDRESS",
        ),
    ],
)
def test_invalid_options_are_rejected(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        run.parse_arguments(arguments)
    assert complaint in capsys.readouterr().err


def test_jobs_write_under_configured_checkpoint_dir(spark, awkward_dir):
    [path] = JOBS["zone_map_load"](spark, awkward_dir).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_conf_is_restored_after_override(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.kerbflow.new": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.getAll == original_conf
