"""Test that the documentation covers every job and lists its actual output columns."""

import re
from pathlib import Path

import pytest

from kerbflow import run
from kerbflow.jobs import JOBS
from kerbflow.sql_specs import has_spec
from tests.support.comparing import run_reference_query
from tests.support.sessions import side_by_side

ROOT = Path(__file__).parents[1]


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        run.parse_arguments(["--help"])
    for text in (
        capsys.readouterr().out,
        (ROOT / "README.md").read_text(encoding="utf-8"),
    ):
        assert JOBS.keys() <= set(re.findall(r"\w+", text))


@pytest.fixture(scope="module")
def columns(request, spark, empty_dir):
    def get_output_columns(job):
        if has_spec(job):
            return run_reference_query(empty_dir, job).column_names
        return JOBS[job](spark.newSession(), empty_dir).columns

    with side_by_side(request, get_output_columns) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_documented_columns_match_job_output(request, columns, job):
    results_doc = (ROOT / "docs" / "results.md").read_text(encoding="utf-8")
    [documented_columns] = re.findall(
        rf"^\| `{job}` \| .* \| (.*) \|$", results_doc, re.MULTILINE
    )
    assert documented_columns.split(", ") == columns[request.node.name].result()
