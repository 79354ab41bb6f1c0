"""Fitting small models on a bounded sample: boosted trees and their isotonic calibration.

The sample's features fit in a few megabytes, so a fit takes about a second in numpy, where MLlib
would start several jobs for each tree. The models score in numpy or as column expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support.columns import nested_literal

_NUM_TREES = 60
_TREE_DEPTH = 4
_NUM_BINS = 64
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 2.0
_CALIBRATION_FOLDS = 3


def sample_training_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` rows whose ``key`` has the smallest hash, whatever the partitioning.

    A bound on the hash comes first, so that about twice the limit reaches the sort.
    """
    share = (2 * limit + 100) / max(rows.count(), 1)
    hashed = F.xxhash64(key)
    return rows.filter(hashed / 2.0**64 + 0.5 <= share).orderBy(hashed).limit(limit)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees whose leaves add up to log-odds, the *margin*.

    Row ``t`` of each array is tree ``t``. Node ``n`` has the children ``2n + 1`` and ``2n + 2``,
    and a feature above the node's cut leads to the second.
    """

    bias: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The margin of each row of a feature matrix."""
        total = np.full(len(rows), self.bias)
        every = np.arange(len(rows))
        for features, cuts, leaves in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            node = np.zeros(len(rows), np.int64)
            for _ in range(_TREE_DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            total += leaves[node - len(cuts)]
        return total

    def margin_column(self, row: Column) -> Column:
        """The margin of an array of features, as an expression of built-in functions."""
        trees = [
            {
                "features": features.tolist(),
                "cuts": cuts.tolist(),
                "leaves": leaves.tolist(),
            }
            for features, cuts, leaves in zip(
                self.features, self.cuts, self.leaves, strict=True
            )
        ]
        schema = "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"

        def add_leaf(total: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_above = row[tree["features"][node]] > tree["cuts"][node]
                return 2 * node + 1 + is_above.cast("int")

            leaf = F.aggregate(F.lit(list(range(_TREE_DEPTH))), F.lit(0), descend)
            return total + tree["leaves"][leaf - self.cuts.shape[1]]

        return F.aggregate(nested_literal(trees, schema), F.lit(self.bias), add_leaf)


@dataclass(frozen=True)
class IsotonicCalibration:
    """Rising steps, joined by slopes, from margins to the share of positives seen at them."""

    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """The calibrated probability of each margin."""
        return np.interp(margins, self.margins, self.shares)

    def margin_at(self, probability: float) -> float:
        """The margin from which on the calibrated probability is at least ``probability``."""
        return float(np.interp(probability, self.shares, self.margins, -np.inf, np.inf))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Newton boosting of the logistic loss, on histograms of the features."""
    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    trees = []
    for _ in range(_NUM_TREES):
        chances = 1 / (1 + np.exp(-margins))
        slopes, curvatures = labels - chances, chances * (1 - chances)
        features, last_bins, leaf_of = _grow_tree(bins, slopes, curvatures)
        slope, curvature = (
            np.bincount(leaf_of, part, 2**_TREE_DEPTH) for part in (slopes, curvatures)
        )
        leaves = _LEARNING_RATE * slope / (curvature + _L2_REGULARIZATION)
        margins += leaves[leaf_of]
        trees.append((features, edges[features, last_bins], leaves))
        if not leaf_of.any():
            break
    return BoostedTrees(bias, *map(np.array, zip(*trees, strict=True)))


def compute_out_of_fold_margins(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each row's margin by trees that were fitted without it."""
    folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        held = folds == fold
        margins[held] = fit_boosted_trees(rows[~held], labels[~held]).margins(
            rows[held]
        )
    return margins


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
    """Isotonic regression, by pooling adjacent violators. Without rows every probability is 0."""
    values, slots, counts = np.unique(margins, return_inverse=True, return_counts=True)
    pools = []
    for highest, rows, positives in zip(
        values, counts, np.bincount(slots, labels), strict=True
    ):
        lowest = highest
        while pools and pools[-1][1] / pools[-1][0] >= positives / rows:
            more_rows, more_positives, lowest, _ = pools.pop()
            rows = rows + more_rows
            positives = positives + more_positives
        pools.append((rows, positives, lowest, highest))
    table = np.array(pools or [(1.0, 0.0, 0.0, 0.0)])
    return IsotonicCalibration(
        table[:, 2:].ravel(), np.repeat(table[:, 1] / table[:, 0], 2)
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Cuts midway between values of a feature. The last one lies above any value."""
    values = np.unique(column)
    between = (values[1:] + values[:-1]) / 2
    chosen = between[
        np.linspace(0, len(between) - 1, min(len(between), _NUM_BINS - 1)).astype(int)
    ]
    return np.pad(
        chosen, (0, _NUM_BINS - len(chosen)), constant_values=np.finfo(float).max
    )


def _grow_tree(
    bins: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's feature and the last bin that goes left, and the leaf of each row."""

    def merit(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return slope**2 / (curvature + _L2_REGULARIZATION)

    def sums_up_to_bin(values: np.ndarray, slots: np.ndarray, nodes: int) -> np.ndarray:
        sums = [
            np.bincount(slot, values, nodes * _NUM_BINS).reshape(nodes, _NUM_BINS)
            for slot in slots
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    node_of = np.zeros(len(slopes), np.int64)
    features, last_bins = [], []
    for nodes in 2 ** np.arange(_TREE_DEPTH):
        slots = bins + node_of * _NUM_BINS
        left = np.array(
            [sums_up_to_bin(part, slots, nodes) for part in (slopes, curvatures)]
        )
        whole = left[..., -1:]
        gains = (merit(*left) + merit(*(whole - left)) - merit(*whole)).reshape(
            nodes, -1
        )
        feature, last_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        last_bin[gains.max(axis=1) < _MIN_SPLIT_GAIN] = _NUM_BINS - 1
        goes_right = bins[feature[node_of], np.arange(len(slopes))] > last_bin[node_of]
        node_of = 2 * node_of + goes_right
        features.append(feature)
        last_bins.append(last_bin)
    return np.concatenate(features), np.concatenate(last_bins), node_of
