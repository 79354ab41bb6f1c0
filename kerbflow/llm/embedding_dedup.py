"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the
search *radius*.

1. Collapse identical vectors with the same label into a single item.
2. Partition large labels into Voronoi *regions* around sampled pivots, which form the top level of
   the tree. Each item is replicated to every region within half the radius, so both endpoints of
   a link land in the region that contains their midpoint.
3. Split oversized regions into blocks. Each task builds cover trees over one or two blocks and
   traverses them together. A link is counted only in the first region containing both endpoints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_pairs_within_radius,
    assign_centres,
    squared_distances,
)
from kerbflow.llm.support import arrays
from kerbflow.llm.support.cells import (
    compute_block_fraction,
    assign_all_pairs_cells,
    map_cells,
)
from kerbflow.llm.support.links import (
    LINK_COUNTS_SCHEMA,
    Pairs,
    aggregate_linked_items,
    count_links,
    to_link_counts_table,
)
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.llm.support.training import sample_training_rows
from kerbflow.operators.lookup import lookup_join

_VECTOR_ELEMENTS_PER_BLOCK = 1 << 20
_REGION_KEY_COLUMNS = ("space", "region")

# Pivots are truncated to this many dimensions. Truncation never increases pairwise distances.
_MAX_PIVOT_DIMENSIONS = 1024
# Pivot spacing in multiples of the radius, so a cluster of near-duplicates gets only one pivot.
_PIVOT_SPACING = 2
_ROUTING_BATCH_ROWS = 512


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    block_rows: int = 8192,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Two vectors are linked if they have the same label and dimension and their cosine similarity,
    computed in double precision, is at least ``min_cosine``.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label``; other columns are
            ignored. A row is never linked if its label is null, or if its vector is null, empty,
            all zeros or contains a null or non-finite value. Rows with a null id are dropped.
            For duplicate ids, the first valid row ordered by label and vector is used.
        min_cosine: Cosine similarity threshold, inclusive.
        block_rows: Approximate number of vectors per tree. Affects performance only.
        max_pivots: Maximum size of the sample that the broadcast pivots are selected from. Every
            vector is still indexed, and the choice of pivots does not affect the result.

    Returns:
        One row per vector (none for empty input) with ``vec_id``, ``n_links`` (number of other
        vectors directly linked to it, including exact duplicates), ``component_id`` (smallest id
        in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    with ScratchDirectory(embeddings.sparkSession, "embedding_dedup") as scratch:
        deduplicated = scratch.step(_deduplicate_embeddings(embeddings))
        valid_rows = deduplicated.filter(F.col("vector").isNotNull())
        items = scratch.step(
            valid_rows.groupBy("label", "vector").agg(
                F.min("vec_id").alias("item"), F.count("*").alias("copies")
            )
        )
        members = _assign_regions(
            items, _cosine_to_distance(min_cosine), block_rows, max_pivots, scratch
        )
        block_fraction = compute_block_fraction(
            F.size("vector"), _VECTOR_ELEMENTS_PER_BLOCK, block_rows
        )
        cell_members = assign_all_pairs_cells(
            members, _REGION_KEY_COLUMNS, ["item"], block_fraction, scratch
        )
        link_counts = map_cells(
            cell_members,
            _REGION_KEY_COLUMNS,
            partial(_compare_cells, min_cosine),
            LINK_COUNTS_SCHEMA,
        )

        item_components = items.join(
            aggregate_linked_items(link_counts, scratch), "item", "left"
        )
        duplicate_items = item_components.filter(
            (F.col("copies") > 1) | F.col("links").isNotNull()
        )
        num_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        component_id = F.coalesce("component", "item", "vec_id")
        return scratch.result(
            deduplicated.join(duplicate_items, ["label", "vector"], "left").select(
                "vec_id",
                num_links.alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )


def _cosine_to_distance(min_cosine: float) -> float:
    return sqrt(2 - 2 * min_cosine)


def _deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with null ``label`` and ``vector`` if it has no valid row."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    content = F.when(is_valid, F.struct("label", vector.alias("vector")))
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long"), content.alias("content"))
        .groupBy("vec_id")
        .agg(F.min("content").alias("content"))
        .select("vec_id", "content.*")
    )


def _assign_regions(
    items: DataFrame,
    radius: float,
    block_rows: int,
    max_pivots: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return one row per item and candidate ``region``, with the item's ``earlier_regions``.

    Regions are scoped to a ``space``: the vectors that share a label and dimension, identified by
    their smallest item id.
    """
    items_with_width = items.withColumn("width", F.size("vector"))
    spaces = scratch.step(
        items_with_width.groupBy("label", "width")
        .agg(F.min("item").alias("space"), F.count("*").alias("population"))
        .filter(F.col("population") > 1)
    )
    max_space_size = spaces.agg(F.max("population")).first()[0] or 0
    items_with_space = lookup_join(items_with_width, spaces, ["label", "width"])
    if max_space_size > block_rows:
        pivots = _select_pivots(
            items, min(max_pivots, 2 * ceil(max_space_size / block_rows)), radius
        )
        num_pivots = F.ceil(F.col("population") / block_rows)
        routed = scratch.step(
            items_with_space.withColumn(
                "regions", _find_candidate_regions(items, pivots, num_pivots, radius)
            )
        )
    else:
        routed = items_with_space.withColumn("regions", F.lit([0]))
    return routed.select("*", F.posexplode("regions").alias("turn", "region")).select(
        *_REGION_KEY_COLUMNS,
        "item",
        "copies",
        "vector",
        F.slice("regions", 1, F.col("turn")).alias("earlier_regions"),
    )


def _select_pivots(items: DataFrame, sample_size: int, radius: float) -> np.ndarray:
    """Select well-separated unit vectors as pivots from a sample of ``sample_size`` items."""
    vectors = (
        sample_training_rows(items, "item", sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    offsets, values = arrays.unpack_list_array(vectors)
    sample = _normalize_vectors(
        offsets, values, min(np.diff(offsets).max(), _MAX_PIVOT_DIMENSIONS)
    )
    return sample[
        np.unique(assign_centres(sample, _PIVOT_SPACING * radius + DISTANCE_TOLERANCE))
    ]


def _find_candidate_regions(
    items: DataFrame, pivots: np.ndarray, num_pivots: Column, radius: float
) -> Column:
    """Find the pivots that may be nearest to some point within half the radius of each vector.

    Only the first ``num_pivots`` pivots are considered.
    """
    broadcast_pivots = items.sparkSession.sparkContext.broadcast(pivots)

    def route_batch(vectors: pa.Array, pivot_counts: np.ndarray) -> pa.Array:
        active_pivots = broadcast_pivots.value[: pivot_counts.max()]
        sq_distances = squared_distances(
            _normalize_vectors(
                *arrays.unpack_list_array(vectors), active_pivots.shape[1]
            ),
            active_pivots,
        )
        sq_distances[np.arange(len(active_pivots)) >= pivot_counts[:, None]] = np.inf
        pivot_distances = np.sqrt(
            squared_distances(active_pivots[sq_distances.argmin(axis=1)], active_pivots)
        )
        # Difference of squared distances = 2 * distance to the boundary * distance between pivots.
        is_candidate = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
            <= radius * pivot_distances + DISTANCE_TOLERANCE
        )
        offsets = arrays.lengths_to_offsets(is_candidate.sum(axis=1))
        return arrays.to_list_array(offsets, is_candidate.nonzero()[1].astype(np.int32))

    @F.arrow_udf("array<int>")
    def route_vectors(vectors: pa.Array, pivot_counts: pa.Array) -> pa.Array:
        batches = [
            slice(start, start + _ROUTING_BATCH_ROWS)
            for start in range(0, len(vectors), _ROUTING_BATCH_ROWS)
        ]
        return pa.concat_arrays(
            [
                route_batch(vectors[batch], pivot_counts[batch].to_numpy())
                for batch in batches
            ]
        )

    return route_vectors("vector", num_pivots)


def _rescale_vectors(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))


def _normalize_vectors(
    offsets: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``width`` dimensions."""
    values = _rescale_vectors(offsets, values)
    truncated_lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(truncated_lengths), width))
    matrix[np.arange(width) < truncated_lengths[:, None]] = values[
        arrays.concat_ranges(offsets[:-1], truncated_lengths)
    ]
    return matrix / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None]


def _compare_cells(
    min_cosine: float, members: pa.Table, cell_offsets: np.ndarray
) -> pa.Table:
    cells = (members[start:end] for start, end in pairwise(cell_offsets.tolist()))
    return to_link_counts_table(
        count_links(
            cell["item"].to_numpy(), cell["copies"].to_numpy(), _links(cell, min_cosine)
        )
        for cell in cells
    )


def _links(cell: pa.Table, min_cosine: float) -> Iterator[Pairs]:
    """Yield links between the two sides of a cell, skipping pairs that share an earlier region."""
    left_rows, right_rows = (
        np.flatnonzero(cell[side].to_numpy()) for side in ("on_left", "on_right")
    )
    if not (len(left_rows) and len(right_rows)):
        return
    vectors = _rescale_vectors(*arrays.unpack_list_array(cell["vector"])).reshape(
        len(cell), -1
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    unit_vectors = vectors / np.sqrt(sq_norms)[:, None]

    offsets, regions = arrays.unpack_list_array(cell["earlier_regions"])
    unique_regions, region_indices = np.unique(regions, return_inverse=True)
    earlier_region_bits = arrays.build_bit_matrix(
        arrays.offsets_to_parent_indices(offsets),
        region_indices,
        len(cell),
        len(unique_regions),
    )

    radius = _cosine_to_distance(min_cosine)
    left_tree = CoverTree(unit_vectors[left_rows], radius)
    right_tree = (
        left_tree
        if left_rows[0] == right_rows[0]
        else CoverTree(unit_vectors[right_rows], radius)
    )
    for left_indices, right_indices, distances in find_pairs_within_radius(
        left_tree, right_tree, radius
    ):
        src = left_rows[left_indices]
        dst = right_rows[right_indices]
        is_link = ~(earlier_region_bits[src] & earlier_region_bits[dst]).any(axis=1)
        # Check the cosine directly for pairs whose distance is within tolerance of the radius.
        borderline = np.flatnonzero(distances > radius - DISTANCE_TOLERANCE)
        dot_products = np.einsum(
            "ij,ij->i", vectors[src[borderline]], vectors[dst[borderline]]
        )
        is_link[borderline] &= (
            dot_products
            / np.sqrt(sq_norms[src[borderline]] * sq_norms[dst[borderline]])
            >= min_cosine
        )
        yield src[is_link], dst[is_link]
