"""Test overstay alerts for high-volume sensors (hot keys) whose readings are split into slices."""

from random import Random

import pytest

from kerbflow.streaming.alerts import overstays
from kerbflow.streaming.deployment import Deployment
from kerbflow.workspace import cached
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    create_isolated_session,
)
from tests.support.tables import Record, at, make_reading, record, write_tables


def test_caches_only_alerts_and_latest_readings_after_three_shuffles(
    spark, tmp_path, monkeypatch
):
    cache_calls = []

    def spy_on_cached(df):
        cache_calls.append(
            (get_physical_plan(df).count("Exchange hashpartitioning"), df.count())
        )
        return cached(df)

    monkeypatch.setattr(overstays, "cached", spy_on_cached)
    parked = [make_reading("parked", 1, at(seconds=10 * n)) for n in range(900)]
    flapping = [make_reading("flapping", n % 2, at(n)) for n in range(300)]
    data_dir = write_tables(tmp_path, lane1_records=parked + flapping)
    alerts_df = overstays.overstay_alerts_stream(
        create_isolated_session(spark, LARGE_SCALE_CONF), data_dir
    )
    assert collect_sorted_rows(alerts_df) == [("parked", at(), at(90), "gateway")]
    assert cache_calls == [(3, 3)]


@pytest.mark.parametrize("batches", [1, 3])
def test_stays_span_slices_and_batches_with_invalid_and_duplicate_readings(
    spark, tmp_path, batches
):
    rng = Random(3)
    records = [record(None), make_reading(None, 1, at()), make_reading(None, 1, at(95))]
    for sensor in range(12):
        occupied, minute = 1, 0
        while minute < 600:
            occupied ^= rng.random() < 0.01
            flag = rng.choices([occupied, None, 7], [20, 1, 1])[0]
            gateway = rng.choice([b"east", b"west", None])
            reading = make_reading(f"s{sensor}", flag, at(minute))._replace(
                record_key=gateway
            )
            records += [reading] * rng.choice([1, 1, 2])
            minute += rng.choice([0, 1, 1])
    records.sort(key=Record.arrival)

    session = create_isolated_session(spark, LARGE_SCALE_CONF)
    deployment = Deployment(f"{tmp_path}/run")
    batch_size = len(records) // batches + 1
    # The last batch is empty.
    for start in range(0, len(records) + batch_size, batch_size):
        data_dir = write_tables(
            tmp_path / "data", lane1_records=records[start : start + batch_size]
        )
        alerts_df = overstays.overstay_alerts_stream(session, data_dir, deployment)
    assert alerts_df.count() > 10
    assert_results_equal(
        alerts_df, run_reference_query(data_dir, "overstay_alerts_stream")
    )
