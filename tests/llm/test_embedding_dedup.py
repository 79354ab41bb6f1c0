"""Tests for cover trees and embedding deduplication against brute-force pairwise comparison."""

from itertools import combinations, pairwise
from math import inf, nan

import numpy as np
import pytest

from kerbflow.llm import cover_tree
from kerbflow.llm.cover_tree import CoverTree, find_pairs_within_radius
from kerbflow.llm.embedding_dedup import find_embedding_components
from tests.llm.support import (
    create_df,
    compute_degrees_and_components,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def _generate_unit_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    points = np.random.default_rng(seed).normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _collect_close_pairs(
    left: CoverTree, right: CoverTree, radius: float
) -> list[tuple[int, int]]:
    return [
        pair
        for left_idx, right_idx, _ in find_pairs_within_radius(left, right, radius)
        for pair in zip(left_idx, right_idx)
    ]


def test_levels_are_nested_and_their_radii_halve():
    tree = CoverTree(_generate_unit_vectors(500, 3, seed=1), 0.2)
    for depth, (level, next_level) in enumerate(pairwise(tree.levels)):
        assert level.radii.max() <= 2 / 2**depth
        assert set(level.centres) <= set(next_level.centres)
    assert sorted(tree.levels[-1].centres) == list(range(500))


def test_traversal_finds_each_pair_within_radius_once():
    left = _generate_unit_vectors(600, 3, seed=2)
    right = _generate_unit_vectors(400, 3, seed=3)
    left[:100] = left[0]
    tree = CoverTree(left, 0.2)

    def is_within_radius(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.linalg.norm(a[:, None] - b, axis=2) <= 0.2

    cross_tree_pairs = _collect_close_pairs(tree, CoverTree(right, 0.2), 0.2)
    assert sorted(cross_tree_pairs) == list(
        zip(*is_within_radius(left, right).nonzero())
    )
    self_join_pairs = sorted(
        tuple(sorted(pair)) for pair in _collect_close_pairs(tree, tree, 0.2)
    )
    assert self_join_pairs == list(
        zip(*np.triu(is_within_radius(left, left), 1).nonzero())
    )


def test_traversal_prunes_most_pairs_in_low_dimensions(monkeypatch):
    tree = CoverTree(_generate_unit_vectors(8000, 3, seed=4), 0.05)
    pair_counts = []

    def spy_squared_distances(left, right, original=cover_tree.squared_distances):
        pair_counts.append(len(left) * len(right))
        return original(left, right)

    monkeypatch.setattr(cover_tree, "squared_distances", spy_squared_distances)
    assert _collect_close_pairs(tree, tree, 0.05)
    assert sum(pair_counts) < 0.1 * 8000**2


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    vectors = _generate_unit_vectors(450, 4, seed=6) * rng.uniform(0.1, 9, (450, 1))
    vectors[:120] = vectors[0] * (1 + rng.normal(0, 0.15, (120, 4)))
    vectors[120:160] = vectors[0]
    labels = rng.choice([1, 1, 1, 2], 450)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    edges = [pair for pair in combinations(range(450), 2) if adjacency[pair]]
    expected = compute_degrees_and_components(range(450), edges)

    embeddings_df = create_df(
        spark, zip(range(450), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert collect_sorted_rows(
        find_embedding_components(embeddings_df, block_rows=block_rows)
    ) == [
        (vec_id, degree, component, vec_id == component)
        for vec_id, (degree, component) in expected.items()
    ]


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 2e300], 1), (31, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 1)]
    rows += [
        (40, [1.0, 7.0, 0.0], 1),
        (41, [0.0, 7.0, 1.0], 1),
        (41, [0.0, 7.0, 1.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, VECTORS_SCHEMA), "vector", "item", "kept"
    )
    expected_matches = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert (
        collect_sorted_rows(find_embedding_components(embeddings_df))
        == expected_singletons + expected_matches
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_embedding_components(create_df(spark, [], VECTORS_SCHEMA))
        )
        == []
    )
