"""Compute each item's link count and connected component from the links found in each cell.

A cell never emits its pairs, whose number can be quadratic in the cell size. Instead it emits one
row per linked item, with the item's link count in that cell and the root of its local connected
component.
"""

from collections.abc import Callable, Iterable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support.scratch import ScratchDirectory

LINK_COUNTS_SCHEMA = "item long, links long, root long"

# This many edges use about 150 MB of memory per task.
_EDGES_PER_TASK = 1_000_000

Pairs = tuple[np.ndarray, np.ndarray]


def count_links(
    items: np.ndarray, copy_counts: np.ndarray, links: Iterable[Pairs]
) -> np.ndarray:
    """Return ``LINK_COUNTS_SCHEMA`` rows for ``links``, given as pairs of indices into ``items``.

    Each item represents ``copy_counts`` identical items, and links to it are weighted accordingly.
    """
    counts = np.zeros(len(items), np.int64)
    roots = np.arange(len(items))
    for left, right in links:
        np.add.at(counts, left, copy_counts[right])
        np.add.at(counts, right, copy_counts[left])
        roots = _union_pairs(roots, left, right)
    return np.column_stack([items, counts, items[roots]])[counts > 0]


def to_link_counts_table(link_counts: Iterable[np.ndarray]) -> pa.Table:
    """Combine the link counts of one or more cells into an Arrow table."""
    return pa.table(
        list(np.concatenate(list(link_counts)).T), ["item", "links", "root"]
    )


def aggregate_linked_items(
    link_counts: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each linked ``item`` with its total ``links`` and ``component`` (smallest member)."""
    link_counts = scratch.step(link_counts)
    edges = (
        link_counts.filter(F.col("item") != F.col("root"))
        .select("item", "root")
        .toDF("a", "b")
    )
    totals = link_counts.groupBy("item").agg(F.sum("links").alias("links"))
    return totals.join(find_connected_components(edges, scratch), "item")


def find_connected_components(
    edges: DataFrame, scratch: ScratchDirectory, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``item`` in the (``a``, ``b``) edges with the smallest item in its ``component``.

    Each pass hashes the edges evenly into blocks, to avoid skew from high-degree vertices, and runs
    union-find on each block. An item is labelled with the first of its local roots in hash order.
    The edges between labels go on to the next pass, until they all fit in a single block.
    """
    labels_by_pass = []
    while (num_blocks := ceil(edges.count() / edges_per_task)) > 1:
        # The hash of a 64-bit integer is one-to-one, so no two items share a rank.
        hash_rank = partial(F.xxhash64, F.lit(len(labels_by_pass)))
        local_roots = _find_local_components(edges, num_blocks, hash_rank).groupBy(
            "item"
        )
        labels = scratch.step(
            local_roots.agg(F.min_by("root", hash_rank("root")).alias("root"))
        )
        labels_by_pass.append(labels)
        contracted = _relabel_with_roots(
            _relabel_with_roots(edges, "a", labels), "b", labels
        ).filter("a != b")
        undirected = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = scratch.step(undirected.distinct())

    roots = _find_local_components(edges, 1, F.col)
    if not labels_by_pass:
        return roots.toDF("item", "component")
    for labels in reversed(labels_by_pass):
        roots = scratch.step(_relabel_with_roots(labels, "root", roots))
    component_ids = scratch.step(
        roots.groupBy("root").agg(F.min("item").alias("component"))
    )
    return roots.join(component_ids, "root").select("item", "component")


def _find_local_components(
    edges: DataFrame, num_blocks: int, rank: Callable[[str], Column]
) -> DataFrame:
    """Return each ``item`` per block with its ``root``, its lowest-``rank`` connected item."""
    block = F.pmod(F.xxhash64("a", "b"), F.lit(num_blocks)).alias("block")
    ranked = edges.select(
        "a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b"), block
    )
    return ranked.groupBy("block").applyInArrow(
        _find_block_roots, "item long, root long"
    )


def _find_block_roots(edges: pa.Table) -> pa.Table:
    endpoints, ranks = (
        np.concatenate([edges[name].to_numpy() for name in names])
        for names in (("a", "b"), ("rank_a", "rank_b"))
    )
    _, first_indices, inverse = np.unique(ranks, return_index=True, return_inverse=True)
    items = endpoints[first_indices]
    roots = _union_pairs(np.arange(len(items)), *inverse.reshape(2, -1))
    return pa.table({"item": items, "root": items[roots]})


def _relabel_with_roots(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each item in ``column`` with its root, leaving unlabelled items unchanged."""
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find, mapping each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
