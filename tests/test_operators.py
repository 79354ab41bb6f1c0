"""Test the DataFrame operators against plain Python reference implementations."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.components import connected_components
from kerbflow.operators.hot_keys import ROWS_PER_SLICE_CONF
from kerbflow.operators.lookup import (
    BROADCAST_BYTES_CONF,
    combined_in_tasks,
    lookup_join,
)
from kerbflow.operators.medians import compute_exact_medians
from kerbflow.operators.sequences import (
    SLICE_COLUMN,
    running_latest,
    running_total,
    slice_hot_keys,
)
from kerbflow.operators.spatial import join_within_radius
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import get_physical_plan, create_isolated_session
from tests.support.tables import create_df

SLICE_SIZE = 200


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    """Return skewed rows: a third with one hot key, a sixth with a null key, and a few per other key."""
    rng = Random(1)
    keys = ["hot"] * 2000 + [None] * 1000 + [f"k{n % 300}" for n in range(3000)]
    rng.shuffle(keys)
    marks = [None] * 400 + [1, 2]
    return [
        (position, key, rng.randrange(9), rng.choice(marks))
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def sequences(spark, steps):
    session = create_isolated_session(spark, {ROWS_PER_SLICE_CONF: str(SLICE_SIZE)})
    input_df = create_df(
        session, steps, "place int, key string, amount bigint, mark int"
    )
    return slice_hot_keys([input_df], lambda df: df, "key", ["place"])


def _group_by_key(steps):
    sorted_rows = sorted(steps, key=lambda row: (row[1] or "", row[0]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[1])]


def test_hot_keys_are_split_into_bounded_slices_without_losing_rows(sequences, steps):
    slices = collect_sorted_rows(sequences.rows.groupBy("key", SLICE_COLUMN).count())
    assert sum(size for _, _, size in slices) == len(steps)
    assert max(size for _, _, size in slices) <= 2 * SLICE_SIZE
    assert {key for key, slice_no, _ in slices if slice_no > 0} == {"hot", None}


def test_lag_and_lead_values_span_slice_boundaries(sequences, steps):
    expected = []
    for rows in _group_by_key(steps):
        positions = [row[0] for row in rows]
        expected += zip(
            positions, [None, *positions[:-1]], [*positions[1:], None], strict=True
        )
    neighbours_df = sequences.with_neighbours("place").rows
    actual_df = neighbours_df.select("place", "previous.place", "next.place").toDF(
        "place", "before", "after"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_running_aggregates_span_slice_boundaries(sequences, steps):
    expected = []
    for rows in _group_by_key(steps):
        positions, _, amounts, marks = zip(*rows, strict=True)
        latest_marks = accumulate(marks, lambda previous, current: current or previous)
        expected += zip(positions, accumulate(amounts), latest_marks, strict=True)
    actual = sequences.with_running(
        {
            "total": running_total(F.col("amount")),
            "latest": running_latest(F.col("mark")),
        }
    )
    assert collect_sorted_rows(
        actual.rows.select("place", "total", "latest")
    ) == sorted(expected)


def test_medians_are_exact_within_and_between_bands(spark):
    rng = Random(2)
    weighted_rows = [
        ("apart", -5_000_000, 1),
        ("apart", 9_000_000, 1),
        ("alone", 3, 1),
        (None, 4, 2),
    ]
    for key, spread in product(range(10), (3, 4_000_000)):
        values = [rng.randint(-spread, spread) for _ in range(rng.randint(1, 30))]
        weighted_rows += [
            (f"{key}/{spread}", value, rng.randint(1, 4)) for value in values
        ]
    values_by_key = defaultdict(list)
    for key, value, weight in weighted_rows:
        values_by_key[key] += [value] * weight
    df = create_df(spark, weighted_rows, "key string, delay bigint, copies bigint")
    medians = dict(
        collect_sorted_rows(compute_exact_medians(df, "key", "delay", "copies"))
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_connected_components_span_long_chains_and_stars(spark):
    chain = range(150)
    star = range(200, 300)
    ring = (400, 401, 402)
    edges = [
        *pairwise(chain),
        *[(250, leaf) for leaf in star],
        *pairwise(ring * 2),
        (500, 500),
    ]
    members = defaultdict(list)
    for vertex, component in collect_sorted_rows(
        connected_components(create_df(spark, edges, "a int, b int"))
    ):
        members[component].append(vertex)
    assert sorted(members.values()) == [list(chain), list(star), list(ring)]


@pytest.mark.parametrize("sites_per_block", [500, 3])
def test_spatial_join_returns_exactly_the_pairs_within_radius(spark, sites_per_block):
    rng = Random(3)
    points = [(0.0, 0.0), (-0.0, 0.0), (600.0, 800.0), (-1000.0, 0.0), (1e300, 1e300)]
    points += [(rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for _ in range(150)]
    sites = [(site_id, 1, *point) for site_id, point in enumerate(points)]
    sites_df = create_df(
        spark, sites, "site int, day int, east_m double, north_m double"
    )
    pairs_df = join_within_radius(
        sites_df, sites_df, sites_df, 1000.0, ["day"], sites_per_block
    )
    assert ("left_salt" in get_physical_plan(pairs_df)) == (sites_per_block == 3)
    assert collect_sorted_rows(
        pairs_df.select("here.site", "there.site").toDF("a", "b")
    ) == [
        (a, b)
        for a, b in product(range(len(points)), repeat=2)
        if math.dist(points[a], points[b]) <= 1000
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(spark, limit, join):
    session = create_isolated_session(spark, {BROADCAST_BYTES_CONF: limit})
    readings_df = create_df(
        session, [("a",), ("a",), ("b",), (None,)], "node_id string"
    )
    zones_df = create_df(session, [("a", 1), (None, 2)], "node_id string, zone_id int")
    joined_df = lookup_join(readings_df, zones_df, ["node_id"])
    assert join in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [("a", 1), ("a", 1)]


def test_partial_aggregation_reduces_hot_key_to_one_row_per_task(spark, steps):
    df = create_df(
        spark, [row[1:3] for row in steps], "key string, amount bigint"
    ).repartition(4)
    partial_sums = collect_sorted_rows(combined_in_tasks(df, ["key"], ["amount"]))
    actual, expected = Counter(), Counter()
    for key, amount in partial_sums:
        actual[key] += amount
    for _, key, amount, _ in steps:
        expected[key] += amount
    assert actual == expected
    assert [key for key, _ in partial_sums].count("hot") == 4
