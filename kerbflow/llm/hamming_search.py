"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Follows Norouzi, Punjani and Fleet (TPAMI 2014). Codes are split into ``m`` segments, each with its
own hash table. *Step* ``t`` probes all values at radius ``t // m`` from segment ``t % m`` of the
query. Any code not found in steps 0 to ``t`` is more than ``t`` bits away, so a query is complete
once its kth verified distance is at most ``t``.

The tables are partitioned into *shards* by segment prefix. A query is routed only to shards whose
prefix is within the radius, and each task probes the remaining suffix bits. Every pass increases
the radius for the queries that are still pending.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.support import arrays
from kerbflow.llm.support.columns import nested_literal
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.operators.hot_keys import SALT_COLUMNS, find_hot_join_keys, salt_join_side

_SHARD_KEY_COLUMNS = ("segment", "lead")
_HITS_SCHEMA = "code binary, distance int, neighbour_id long"
_NEIGHBOURS_TYPE = "array<struct<distance: int, neighbour_id: long>>"

_RADII_PER_PASS = 2
_SEGMENT_BITS = range(4, 37)
_PREFIX_BITS = range(1, 19)
_LOOKUP_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _SegmentLayout:
    """Bit layout of a code. Segment ``s`` spans ``[cuts[s], cuts[s + 1])``, MSB first."""

    cuts: tuple[int, ...]
    lead_bits: int

    @property
    def segments(self) -> int:
        return len(self.cuts) - 1

    @property
    def bits(self) -> int:
        return self.cuts[-1]


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as one bit per element, set for positive, non-NaN values.

    Returns null for a null or empty vector.
    """

    def is_positive(value: Column) -> Column:
        return F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))

    def encode_byte(offset: Column) -> Column:
        bits = [
            is_positive(F.get(vector, offset + bit)).cast("int") for bit in range(8)
        ]
        return F.lpad(F.hex(reduce(lambda acc, x: 2 * acc + x, bits)), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_byte
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int = 10, shard_rows: int = 250_000
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query by Hamming distance.

    Args:
        queries: DataFrame with ``id`` and a binary ``code``; other columns are ignored. Shorter
            codes are right-padded with zeros. Rows with a null in either column are dropped. For
            duplicate ids, the smallest code is used.
        corpus: Same schema and handling as ``queries``. Self-matches are included.
        k: Number of neighbours per query. Ties are broken by the smaller id. If the corpus has
            fewer than ``k`` rows, all of them are returned.
        shard_rows: Approximate number of codes, and of queries, per task; skewed shards are
            salted. Affects performance only.

    Returns:
        DataFrame with ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``. Empty
        if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    with ScratchDirectory(corpus.sparkSession, "hamming_search") as scratch:
        queries, corpus = (
            scratch.step(_deduplicate_codes(df)) for df in (queries, corpus)
        )
        num_bytes = queries.union(corpus).agg(F.max(F.length("code"))).first()[0] or 1
        padded_code = F.rpad("code", num_bytes, F.lit(b"\0"))
        queries, corpus = (
            df.withColumn("code", padded_code) for df in (queries, corpus)
        )

        neighbours = _search_neighbours(
            queries.select("code").distinct(), corpus, num_bytes, k, shard_rows, scratch
        )
        exploded = queries.join(neighbours, "code").select(
            "id", F.posexplode("nearest")
        )
        return scratch.result(
            exploded.select(
                F.col("id").alias("query_id"),
                (F.col("pos") + 1).alias("rank"),
                "col.neighbour_id",
                "col.distance",
            )
        )


def _deduplicate_codes(rows: DataFrame) -> DataFrame:
    non_null_rows = rows.select(F.col("id").cast("long"), "code").dropna()
    return non_null_rows.groupBy("id").agg(F.min("code").alias("code"))


def _plan_layout(num_bits: int, rows: int, shard_rows: int) -> _SegmentLayout:
    """Size segments for about one bucket per row, and shards for about ``shard_rows`` rows."""

    def compute_bit_width(cardinality: float, allowed_widths: range) -> int:
        return min(
            max(ceil(log2(max(cardinality, 1))), allowed_widths[0]), allowed_widths[-1]
        )

    num_segments = ceil(num_bits / compute_bit_width(rows, _SEGMENT_BITS))
    prefix_bits = min(
        compute_bit_width(rows / shard_rows, _PREFIX_BITS), num_bits // num_segments - 1
    )
    return _SegmentLayout(
        tuple(num_bits * i // num_segments for i in range(num_segments + 1)),
        prefix_bits,
    )


def _search_neighbours(
    codes: DataFrame,
    corpus: DataFrame,
    num_bytes: int,
    k: int,
    shard_rows: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each distinct query ``code`` with an array of its ``nearest`` neighbours."""
    corpus_size = corpus.count()
    layout = _plan_layout(8 * num_bytes, corpus_size, shard_rows)
    k = min(k, corpus_size)
    pending = codes.withColumn("nearest", F.array().cast(_NEIGHBOURS_TYPE))
    if not corpus_size:
        return pending

    index = corpus.select(
        "id",
        "code",
        F.posexplode(_extract_segment_prefixes(layout)).alias(*_SHARD_KEY_COLUMNS),
    )
    distance_bound = F.coalesce(F.get("nearest", k - 1)["distance"], F.lit(layout.bits))
    steps_per_pass = _RADII_PER_PASS * layout.segments
    completed = []
    for first_step in count(0, steps_per_pass):
        steps = range(first_step, first_step + steps_per_pass)
        routed_queries = _route_queries_to_shards(
            pending.select("code", distance_bound.alias("bound")), layout, steps
        )
        hot_keys = scratch.step(
            find_hot_join_keys(
                index, routed_queries, _SHARD_KEY_COLUMNS, per_slice=shard_rows
            )
        )
        index_groups = salt_join_side(
            index, "left", hot_keys, _SHARD_KEY_COLUMNS, ["id"]
        ).groupBy(*_SHARD_KEY_COLUMNS, *SALT_COLUMNS)
        query_groups = salt_join_side(
            routed_queries, "right", hot_keys, _SHARD_KEY_COLUMNS, ["code"]
        ).groupBy(*_SHARD_KEY_COLUMNS, *SALT_COLUMNS)
        hits = index_groups.cogroup(query_groups).applyInArrow(
            _make_shard_searcher(layout, steps, k), _HITS_SCHEMA
        )

        top_k = scratch.step(_merge_top_k(pending, hits, k))
        completed.append(top_k.filter(distance_bound < steps.stop))
        pending = top_k.filter(distance_bound >= steps.stop)
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)


def _extract_segment_prefixes(layout: _SegmentLayout) -> Column:
    """Return an array with the prefix of each segment of ``code``."""

    def extract_prefix(start: int) -> Column:
        hex_word = F.rpad(F.hex(F.substring("code", start // 8 + 1, 4)), 8, "0")
        word = F.conv(hex_word, 16, 10).cast("long")
        return (
            F.shiftright(word, 32 - start % 8 - layout.lead_bits) % 2**layout.lead_bits
        )

    return F.array(*map(extract_prefix, layout.cuts[:-1]))


def _route_queries_to_shards(
    queries: DataFrame, layout: _SegmentLayout, steps: range
) -> DataFrame:
    """Replicate each query to the shards probed in ``steps``, pruned by its distance ``bound``."""
    flip_masks = np.arange(2**layout.lead_bits)
    flip_masks = flip_masks[
        np.bitwise_count(flip_masks) <= steps[-1] // layout.segments
    ]
    first_probe_step = F.bit_count("flip") * layout.segments + F.col("segment")
    return (
        queries.select(
            "*",
            F.posexplode(_extract_segment_prefixes(layout)).alias(*_SHARD_KEY_COLUMNS),
        )
        .filter(steps.start + F.col("segment") <= F.col("bound"))
        .withColumn(
            "flip", F.explode(nested_literal(flip_masks.tolist(), "array<long>"))
        )
        .filter(first_probe_step <= F.col("bound"))
        .select(
            "code",
            "bound",
            "segment",
            F.col("lead").bitwiseXOR(F.col("flip")).alias("lead"),
        )
    )


def _merge_top_k(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Merge new hits into each query's ``nearest`` neighbours, keeping the top ``k``."""
    distance_window = Window.partitionBy("code").orderBy(
        F.asc_nulls_last("distance"), "neighbour_id"
    )
    hit = F.when(F.col("distance").isNotNull(), F.struct("distance", "neighbour_id"))
    return (
        queries.select("code", F.inline_outer("nearest"))
        .unionByName(hits)
        .withColumn("place", F.dense_rank().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy("code")
        .agg(F.sort_array(F.collect_set(hit)).alias("nearest"))
    )


def _make_shard_searcher(layout: _SegmentLayout, steps: range, k: int) -> Callable:
    """Build the cogroup function that searches a shard for the ``steps`` that use its segment."""

    def search_shard(rows: pa.Table, queries: pa.Table) -> pa.Table:
        hits = np.zeros((0, 3), np.int64)
        if len(rows) and len(queries):
            segment = rows["segment"][0].as_py()
            shard = _ShardIndex(rows, layout, segment, k)
            codes = _to_byte_matrix(queries["code"])
            distance_bounds = queries["bound"].to_numpy().copy()
            for step in steps[segment :: layout.segments]:
                active_indices = np.flatnonzero(distance_bounds >= step)
                for candidates in shard.verified(
                    codes, active_indices, step // layout.segments
                ):
                    is_within_bound = (
                        candidates[:, 1] <= distance_bounds[candidates[:, 0]]
                    )
                    hits = _select_top_k(
                        np.concatenate([hits, candidates[is_within_bound]]),
                        distance_bounds,
                        k,
                    )
        query_indices, distances, neighbour_ids = hits.T
        columns = [
            queries["code"].take(query_indices),
            distances.astype(np.int32),
            neighbour_ids,
        ]
        return pa.table(columns, ["code", "distance", "neighbour_id"])

    return search_shard


def _select_top_k(hits: np.ndarray, distance_bounds: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` hits and tighten its bound in place to the kth distance."""
    hits = hits[np.lexsort(hits.T[::-1])]
    ranks = arrays.rank_within_runs(hits[:, 0])
    query_indices, kth_distances, _ = hits[ranks == k - 1].T
    distance_bounds[query_indices] = kth_distances
    return hits[ranks < k]


def _to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length codes to a byte matrix, zero-padded to whole 64-bit words."""
    matrix = arrays.unpack_binary_array(codes)[1].reshape(len(codes), -1)
    return np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8)))


def _extract_bit_field(codes: np.ndarray, start: int, end: int) -> np.ndarray:
    """Extract bits ``[start, end)`` of each code as an integer."""
    bits = np.unpackbits(codes[:, start // 8 : (end + 7) // 8], axis=1)[:, start % 8 :]
    return bits[:, : end - start] @ (1 << np.arange(end - start)[::-1])


class _ShardIndex:
    """Index of the codes that share a segment prefix, bucketed by the segment's suffix bits."""

    def __init__(
        self, rows: pa.Table, layout: _SegmentLayout, segment: int, k: int
    ) -> None:
        start, end = layout.cuts[segment : segment + 2]
        self._lead, self._rest = (
            partial(_extract_bit_field, start=field_start, end=field_end)
            for field_start, field_end in pairwise(
                [start, start + layout.lead_bits, end]
            )
        )
        ids = rows["id"].to_numpy()
        codes = _to_byte_matrix(rows["code"])
        buckets = self._rest(codes)
        words = codes.view(np.uint64)

        # For duplicate codes, only the k smallest ids can appear in any query's top k.
        order = np.lexsort([ids, *words.T, buckets])
        order = order[arrays.rank_within_runs(*words[order].T) < k]
        self._ids, self._words = ids[order], words[order]
        self._own_lead = self._lead(codes[:1])
        table_size = 2 ** (end - start - layout.lead_bits)
        self._offsets = arrays.lengths_to_offsets(
            np.bincount(buckets[order], minlength=table_size)
        )
        self._flipped_bits = np.bitwise_count(np.arange(table_size))

    def verified(
        self, codes: np.ndarray, active_indices: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidates whose segment is exactly ``radius`` bits from the query's.

        Each row holds the query index, the full Hamming distance and the neighbour id.
        """
        words = codes.view(np.uint64)
        for query_indices, buckets in self._lookups(codes, active_indices, radius):
            starts = self._offsets[buckets]
            sizes = self._offsets[buckets + 1] - starts
            batch_size = _LOOKUP_BATCH_SIZE // words.shape[1]
            for probe_indices, row_indices in arrays.iter_range_batches(
                starts, sizes, batch_size
            ):
                diff_bits = (
                    words[query_indices[probe_indices]] ^ self._words[row_indices]
                )
                distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                yield np.column_stack(
                    [query_indices[probe_indices], distances, self._ids[row_indices]]
                )

    def _lookups(
        self, codes: np.ndarray, active_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and buckets whose prefix and suffix distances sum to ``radius``."""
        prefix_distances = np.bitwise_count(
            self._lead(codes[active_indices]) ^ self._own_lead
        )
        for prefix_distance in range(
            min(radius, int(prefix_distances.max(initial=0))) + 1
        ):
            flip_masks = np.flatnonzero(self._flipped_bits == radius - prefix_distance)
            query_indices = active_indices[prefix_distances == prefix_distance]
            for batch in arrays.iter_weighted_batches(
                np.full(len(query_indices), len(flip_masks)), _LOOKUP_BATCH_SIZE
            ):
                buckets = self._rest(codes[query_indices[batch]])[:, None] ^ flip_masks
                yield np.repeat(query_indices[batch], len(flip_masks)), buckets.ravel()
