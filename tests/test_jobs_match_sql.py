"""Test that every job with an exact result matches its reference SQL query."""

from random import Random

import pytest

from kerbflow.jobs import JOBS
from kerbflow.sql_specs import has_spec
from tests.support.awkward import HOT_SENSOR, awkward_tables
from tests.support.comparing import assert_results_equal, run_reference_query
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    create_isolated_session,
    side_by_side,
)
from tests.support.tables import at, write_tables

EXACT_JOBS = [name for name in JOBS if has_spec(name)]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    cases = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, {}),
        "as_if_huge": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }

    def run_job(job, case):
        data_dir, conf = cases[case]
        result_df = JOBS[job](create_isolated_session(spark, conf), data_dir)
        return (
            result_df.toArrow(),
            run_reference_query(data_dir, job),
            get_physical_plan(result_df),
        )

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("case", ["sample", "awkward", "as_if_huge", "empty"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_query(request, results, job, case):
    actual, expected, plan = results[request.node.name].result()
    assert_results_equal(actual, expected)
    assert (
        len(expected) > 0 or case == "empty"
    ), f"the tables give {job} nothing to find"
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("job", ["zone_assignment_history", "zone_totals_as_of"])
def test_zone_history_is_correct_when_edits_are_skewed_to_one_sensor(
    spark, tmp_path, job
):
    rng = Random(6)
    write_tables(tmp_path, **awkward_tables())
    edits = [
        (
            edit_id,
            at(rng.randrange(900) / 4),
            HOT_SENSOR,
            rng.choice([None, 1, 1, 1, 2]),
            None,
        )
        for edit_id in range(1000, 2500)
    ]
    data_dir = write_tables(tmp_path, zone_map_edits=edits)
    assert_results_equal(
        JOBS[job](create_isolated_session(spark, LARGE_SCALE_CONF), data_dir),
        run_reference_query(data_dir, job),
    )
