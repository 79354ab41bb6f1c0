"""Test that approximate aggregations stay within their documented error bounds."""

import math

import pytest

from kerbflow.plans.quality import sketches
from tests.support.comparing import collect_sorted_rows, run_sql

_FROM_LIVE_LANE = "FROM lane_readings WHERE lane = 1"
_QUARTER_HOUR_BUCKET = "time_bucket(INTERVAL 15 MINUTES, broker_time)"
_HOUR_BUCKET = "date_trunc('hour', broker_time)"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_sensor_counts_are_within_five_percent(spark, data_dir):
    buckets = {"quarter": _QUARTER_HOUR_BUCKET, "hour": _HOUR_BUCKET, "all": "NULL"}
    query = " UNION ALL ".join(
        f"SELECT '{granularity}' AS kind, {bucket_expr} AS start, count(*), count(DISTINCT node_id) "
        f"{_FROM_LIVE_LANE} AND node_id IS NOT NULL GROUP BY ALL HAVING count(*) > 0"
        for granularity, bucket_expr in buckets.items()
    )
    exact = collect_sorted_rows(run_sql(data_dir, query, "lane_readings"))
    estimated = collect_sorted_rows(sketches.active_sensors_approx(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = (
        f"SELECT epoch({_HOUR_BUCKET}) AS hour, "
        "list_sort(list((epoch_us(broker_time) - epoch_us(event_time)) / 1e6)) AS delays "
        f"{_FROM_LIVE_LANE} AND event_time IS NOT NULL GROUP BY ALL ORDER BY hour"
    )
    exact = run_sql(data_dir, query, "lane_readings").to_pylist()
    estimated = collect_sorted_rows(sketches.delivery_delay_quantiles(spark, data_dir))
    for (hour, count, *quantiles), expected in zip(estimated, exact, strict=True):
        delays = expected["delays"]
        assert (hour.timestamp(), count) == (expected["hour"], len(delays))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_detects_all_heavy_hitters_and_no_low_volume_sensors(spark, data_dir):
    query = (
        f"SELECT {_HOUR_BUCKET} AS hour, node_id, count(*) AS own, "
        "(sum(count(*)) OVER (PARTITION BY hour))::BIGINT AS total "
        f"{_FROM_LIVE_LANE} AND node_id IS NOT NULL GROUP BY hour, node_id"
    )
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(data_dir, query, "lane_readings"))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.chatty_sensors_approx(spark, data_dir))
    }
    assert {
        key
        for key, (exact_count, total) in exact.items()
        if exact_count >= 0.02 * total
    } <= estimated.keys()
    for key, (hour_readings, estimated_count) in estimated.items():
        exact_count, total = exact[key]
        assert hour_readings == total
        assert exact_count >= 0.01 * total
        assert abs(estimated_count - exact_count) <= 0.005 * total
