"""Find lines within a length-dependent edit distance of an earlier line.

The similarity join follows Pass-Join (Li et al., VLDB 2011). A line that allows ``k`` edits has
``k + 1`` segments, taken alternately from its start and end. For some ``j``, a similar line then
contains the ``j``th segment from one end, unchanged and shifted by at most ``j`` positions. Lines
in the same *length class* share a segment width. Each line probes the classes that its shorter
matches could belong to, using the substrings that could be such a segment.

1. Count all segment and probe keys. Shuffle those that may match a segment, without their text, to
   their *anchor*, the first line with that key. Each line has one posting per anchor.
2. At each anchor, pair lines that share a key and pass the length and character count filters.
3. Verify each line against its earliest few candidates per anchor. Most lines have no other
   candidates, and even for hot keys this resolves most lines.
4. Group the *open* (unresolved) lines of hot keys with their remaining candidates under one *home*,
   the anchor where most of them have their most frequent key. Each cell emits one assignment row
   per line, and a line's text is shuffled to a home once, regardless of how many pairs it is in.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from math import ceil
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.edit_distance import is_within_edit_distance
from kerbflow.llm.support import arrays
from kerbflow.llm.support.cells import (
    compute_block_fraction,
    assign_bipartite_cells,
    map_cells,
)
from kerbflow.llm.support.met_keys import (
    MAX_HOLDERS,
    Keys,
    MatchedKeys,
    map_matched_keys,
)
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.operators.lookup import lookup_join

POSITION_COLUMNS = ("doc_id", "line_no")
POSITION_SCHEMA = "doc_id long, line_no int"

_EARLIER_POSITION_COLUMNS = ("earlier_id", "earlier_no")
_POSTINGS_SCHEMA = (
    f"{POSITION_SCHEMA}, anchor long, keys binary, outline binary, is_open boolean"
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_BYTES = 64 << 10
_VERIFY_BATCH_BYTES = 2 << 20
_KEY_BATCH_BYTES = 2 << 20
_PAIR_BATCH_SIZE = 20_000
_NUM_CHAR_CLASSES = 32
_MAX_INITIAL_CANDIDATES = 4

# Longer lines distribute their keys across several anchors to bound the cell size.
_CHARS_PER_ANCHOR = 2048

# Compact line signature that postings carry instead of the text, in the ``outline`` column.
_SIGNATURE_DTYPE = np.dtype(
    [("home", "<u4"), ("length", "<i4"), ("char_counts", "u1", _NUM_CHAR_CLASSES)]
)
_LINE_METADATA_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("line_no", "<i4"), ("outline", _SIGNATURE_DTYPE)]
)

# Keys are larger than the text, so count length classes in passes that each free their disk space.
_NUM_PASSES = 4
_SMALLEST_WAVE_CHARS = 32 << 20

# Takes (later, earlier) row indices and returns the indices of the pairs that pass.
_PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NearDuplicateRule:
    """Edit distance threshold for near-duplicates, based on the length of the shorter line."""

    edits: int
    chars_per_edit: int
    min_chars: int

    def edits_for(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed when the shorter lines have these lengths."""
        return np.maximum(self.edits, lengths // self.chars_per_edit)


class _InvertedIndex(NamedTuple):
    """Sorted lists of the ``rows`` containing each key in each cell, delimited by ``offsets``."""

    offsets: np.ndarray
    rows: np.ndarray
    is_segment: np.ndarray


class _CandidateRanges(NamedTuple):
    """For each row in ``later``, the range of ``earlier`` rows to compare it with."""

    later: np.ndarray
    earlier: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def find_near_duplicate_lines(
    lines: DataFrame,
    rule: NearDuplicateRule,
    block_rows: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the positions of lines that are near-duplicates of an earlier line.

    ``lines`` must be materialized, distinct and have a ``length`` column.
    """
    lines = lines.select(*POSITION_COLUMNS, "text", "length").filter(
        F.col("length") >= rule.min_chars
    )

    def find_initial_candidates(postings: DataFrame) -> DataFrame:
        schema = f"{_POSTINGS_SCHEMA}, earlier_id long, earlier_no int"
        blocked = postings.withColumn("right_block", F.lit(0))
        compare = partial(
            _compare_in_batches,
            partial(_generate_initial_candidates, rule),
            "keys",
            _KEY_BATCH_BYTES,
        )
        return scratch.step(map_cells(blocked, ["anchor"], compare, schema))

    candidates = reduce(
        DataFrame.union,
        map(find_initial_candidates, _build_postings(lines, rule, block_rows)),
    )
    is_pair = F.col("earlier_id").isNotNull()
    pairs = scratch.step(_deduplicate_candidates(candidates.filter(is_pair)))
    hot_postings = candidates.filter(~is_pair).drop(*_EARLIER_POSITION_COLUMNS)
    positions = (
        pairs.select(*POSITION_COLUMNS)
        .union(pairs.select(*_EARLIER_POSITION_COLUMNS))
        .union(hot_postings.select(*POSITION_COLUMNS))
    )
    lines = scratch.step(
        lookup_join(
            lines, scratch.step(positions.distinct()), POSITION_COLUMNS, "left_semi"
        )
    )
    duplicates = _verified(pairs, lines.drop("length"), rule, scratch)

    resolved = duplicates.withColumn("is_settled", F.lit(True))
    is_open = F.col("is_open") & F.isnull("is_settled")
    hot_postings = lookup_join(
        hot_postings, resolved, POSITION_COLUMNS, "left"
    ).withColumn("is_open", is_open)
    if hot_postings.filter("is_open").isEmpty():
        return duplicates
    hot_key_duplicates = _find_hot_key_duplicates(
        hot_postings.drop("is_settled"), lines, rule, block_rows, scratch
    )
    return duplicates.union(hot_key_duplicates)


def _build_postings(
    lines: DataFrame, rule: NearDuplicateRule, block_rows: int
) -> list[DataFrame]:
    """Build the postings for each pass: one row per line and anchor, with the keys that may match."""
    length = F.col("length")
    max_length, total_chars = lines.agg(F.max(length), F.sum(length)).first()
    class_starts = [rule.min_chars]
    while class_starts[-1] <= (max_length or rule.min_chars):
        class_starts.append(class_starts[-1] * 4 // 3 + 1)
    length_classes = [range(*bounds) for bounds in pairwise(class_starts)]
    num_passes = min(
        _NUM_PASSES,
        len(length_classes),
        ceil((total_chars or 1) / _SMALLEST_WAVE_CHARS),
    )
    passes = [length_classes[i::num_passes] for i in range(num_passes)]

    def is_in_pass(pass_classes: list[range]) -> Column:
        conditions = [
            length.between(lengths[0], lengths[-1] + int(rule.edits_for(lengths[-1])))
            for lengths in pass_classes
        ]
        return reduce(or_, conditions)

    def build_pass_postings(
        pass_classes: list[range], num_chars: int | None
    ) -> DataFrame:
        return map_matched_keys(
            lines.filter(is_in_pass(pass_classes)),
            num_chars or 1,
            lambda chunk: (
                _serialize_line_metadata(chunk),
                _generate_probe_keys(chunk, rule, pass_classes),
            ),
            partial(_build_chunk_postings, pass_classes[0][0], block_rows),
            f"{_POSTINGS_SCHEMA}, left_block int",
        )

    chars_per_pass = lines.agg(
        *[F.sum(F.when(is_in_pass(pass_classes), length)) for pass_classes in passes]
    ).first()
    return list(map(build_pass_postings, passes, chars_per_pass))


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs to verify first.

    Pairs found only in open postings are deferred, unless they are among a line's earliest few.
    """
    candidate_rank = F.row_number().over(
        Window.partitionBy(*POSITION_COLUMNS).orderBy(*_EARLIER_POSITION_COLUMNS)
    )
    return (
        candidates.groupBy(*POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS)
        .agg(F.min("is_open").alias("can_wait"))
        .withColumn("turn", candidate_rank)
        .filter(~F.col("can_wait") | (F.col("turn") <= _MAX_INITIAL_CANDIDATES))
        .select(*POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS)
    )


def _verified(
    pairs: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Verify candidate ``pairs`` and return the distinct positions of the later lines that match."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(partial(_verify_candidate_pairs, rule), batches)

    pairs_with_text = pairs.join(
        texts.toDF(*_EARLIER_POSITION_COLUMNS, "earlier"),
        list(_EARLIER_POSITION_COLUMNS),
    ).join(texts, list(POSITION_COLUMNS))
    return scratch.step(
        pairs_with_text.drop(*_EARLIER_POSITION_COLUMNS)
        .mapInArrow(verify_batches, POSITION_SCHEMA)
        .distinct()
    )


def _find_hot_key_duplicates(
    hot_postings: DataFrame,
    lines: DataFrame,
    rule: NearDuplicateRule,
    block_rows: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the distinct positions of open lines in ``hot_postings`` that match an earlier line."""
    by_anchor = assign_bipartite_cells(
        hot_postings, ["anchor"], POSITION_COLUMNS, F.lit(1 / block_rows), scratch
    )
    assign_homes = partial(
        _compare_in_batches,
        partial(_assign_home_groups, rule),
        "keys",
        _KEY_BATCH_BYTES,
    )
    assignments = map_cells(
        by_anchor,
        ["anchor"],
        assign_homes,
        f"{POSITION_SCHEMA}, home long, is_open boolean",
    )
    distinct_assignments = scratch.step(
        assignments.groupBy(*POSITION_COLUMNS, "home").agg(
            F.max("is_open").alias("is_open")
        )
    )
    assigned_lines = scratch.step(
        lookup_join(lines, distinct_assignments, POSITION_COLUMNS)
    )
    block_fraction = compute_block_fraction(
        F.col("length"), _VERIFY_BATCH_BYTES, block_rows
    )
    by_home = assign_bipartite_cells(
        assigned_lines, ["home"], POSITION_COLUMNS, block_fraction, scratch
    )

    # These cells are CPU-heavy for their size, so Spark must not coalesce their partitions by size.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compare = partial(
        _compare_in_batches,
        partial(_find_duplicates_in_cells, rule),
        "text",
        _VERIFY_BATCH_BYTES,
    )
    return scratch.step(
        map_cells(
            by_home, ["home"], compare, POSITION_SCHEMA, num_partitions
        ).distinct()
    )


def _verify_candidate_pairs(
    rule: NearDuplicateRule, pairs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the position of the later line in each near-duplicate pair.

    If the first of a line's consecutive pairs matches, the rest are skipped.
    """

    def filter_matches(rows: np.ndarray) -> np.ndarray:
        return rows[
            _are_near_duplicates(
                rule, pairs["text"].take(rows), pairs["earlier"].take(rows)
            )
        ]

    ranks = arrays.rank_within_runs(
        *[pairs[name].to_numpy() for name in POSITION_COLUMNS]
    )
    first_matches = filter_matches(np.flatnonzero(ranks == 0))
    remaining = np.flatnonzero(ranks)
    remaining_matches = filter_matches(
        remaining[~np.isin(remaining - ranks[remaining], first_matches)]
    )
    return pairs.select(POSITION_COLUMNS).take(
        np.concatenate([first_matches, remaining_matches])
    )


def _are_near_duplicates(
    rule: NearDuplicateRule, left: pa.Array, right: pa.Array
) -> np.ndarray:
    is_match = np.zeros(len(left), bool)
    for batch_slice in arrays.iter_text_batches(left, _VERIFY_BATCH_BYTES):
        offsets, chars = _to_code_points(
            pa.chunked_array([left[batch_slice], right[batch_slice]])
        )
        pair_indices = np.arange(len(offsets) - 1).reshape(2, -1)
        max_edits = rule.edits_for(np.diff(offsets)[pair_indices].min(axis=0))
        is_match[batch_slice] = is_within_edit_distance(
            offsets, chars, *pair_indices, max_edits
        )
    return is_match


def _serialize_line_metadata(lines: pa.Table) -> bytes:
    """Serialize the position and signature of each line, leaving ``home`` unset."""
    metadata = np.zeros(len(lines), _LINE_METADATA_DTYPE)
    signatures = metadata["outline"]
    metadata["doc_id"], metadata["line_no"] = (
        lines[name].to_numpy() for name in POSITION_COLUMNS
    )
    signatures["length"] = lines["length"].to_numpy()
    for batch_slice in arrays.iter_weighted_batches(
        signatures["length"], _HASH_BATCH_BYTES
    ):
        signatures["char_counts"][batch_slice] = _count_char_classes(
            *_to_code_points(lines["text"][batch_slice])
        )
    return metadata.tobytes()


def _count_holders(lengths: np.ndarray) -> np.ndarray:
    """Return the number of holders (key buckets) per line. Each holder may become an anchor."""
    return (-(-lengths // _CHARS_PER_ANCHOR)).clip(max=MAX_HOLDERS)


def _build_chunk_postings(
    salt: int, block_rows: int, notes: bytes, met: MatchedKeys
) -> pa.Table:
    """Build a chunk's postings from its line metadata (``notes``) and matched keys (``met``).

    Hot keys that span several blocks are moved out of block 0 and marked open.
    """
    lines = np.frombuffer(notes, _LINE_METADATA_DTYPE).copy()
    line_indices = np.arange(len(lines)).repeat(
        _count_holders(lines["outline"]["length"])
    )[met.holders]
    anchors = arrays.mix64(met.anchors).view(np.int64) ^ salt
    top_anchors = np.zeros(len(lines), np.int64)
    np.maximum.at(top_anchors, line_indices, met.counts << 32 | anchors & 0xFFFFFFFF)
    lines["outline"]["home"] = top_anchors

    # Round block counts up to powers of two so keys of similar frequency put a line in one block.
    masks = (1 << np.ceil(np.log2(-(-met.counts // block_rows))).astype(np.int64)) - 1
    position_hashes = arrays.mix64(
        arrays.mix64(lines["doc_id"]).view(np.int64) + lines["line_no"]
    )
    blocks = masks + (position_hashes.view(np.int64)[line_indices] & masks)
    order = np.lexsort([anchors, blocks * len(lines) + line_indices])
    offsets = arrays.find_run_offsets(
        anchors[order], blocks[order], line_indices[order]
    )
    first_indices = order[offsets[:-1]]
    posting_lines = lines[line_indices[first_indices]]
    return pa.table(
        {
            "doc_id": posting_lines["doc_id"].copy(),
            "line_no": posting_lines["line_no"].copy(),
            "anchor": anchors[first_indices],
            "keys": arrays.to_binary_array(
                offsets, (met.values << 1 | met.is_sought)[order]
            ),
            "outline": arrays.to_binary_array(
                np.arange(len(offsets)), posting_lines["outline"]
            ),
            "is_open": blocks[first_indices] > 0,
            "left_block": blocks[first_indices].astype(np.int32),
        }
    )


def _count_char_classes(offsets: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Count the characters of each class in each line, modulo 256."""
    num_bins = (len(offsets) - 1) * _NUM_CHAR_CLASSES
    bins = np.arange(0, num_bins, _NUM_CHAR_CLASSES).repeat(np.diff(offsets)) + (
        chars & _NUM_CHAR_CLASSES - 1
    )
    return (
        np.bincount(bins, minlength=num_bins)
        .astype(np.uint8)
        .reshape(-1, _NUM_CHAR_CLASSES)
    )


def _compute_segment_width(rule: NearDuplicateRule, length_class: range) -> int:
    """Return the largest width at which the segments fit in every line of a length class."""
    next_edit_length = (rule.edits_for(length_class[0]) + 1) * rule.chars_per_edit
    limiting_lengths = np.array(
        [length_class[0], min(next_edit_length, length_class[-1])]
    )
    return int((limiting_lengths // (rule.edits_for(limiting_lengths) + 1)).min())


def _plan_probes(
    num_segments: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-segment probe offsets, and each probe's distance from its line end and zone.

    Even segments are measured from the start of the line and odd ones from the end. Each segment
    has its own zone until the allowed shift makes probe ranges overlap. The remaining segments on
    each side share one zone.
    """
    ranks, sides = np.divmod(np.arange(num_segments), 2)
    min_distances = ranks * (width - 1)
    max_distances = ranks * (width + 1)
    min_distances = np.where(ranks > width // 2, max_distances - width, min_distances)
    counts = max_distances - min_distances + 1
    zones = 2 * ranks.clip(max=width // 2) + sides
    return (
        arrays.lengths_to_offsets(counts),
        arrays.concat_ranges(min_distances, counts),
        zones.repeat(counts),
    )


def _generate_probe_keys(
    lines: pa.Table, rule: NearDuplicateRule, length_classes: list[range]
) -> Iterator[Keys]:
    """Yield each line's probe keys for ``length_classes``.

    The unshifted probes for a line's own class are its segments.
    """
    all_lengths = lines["length"].to_numpy()
    length_order = all_lengths.argsort().astype(np.int32)
    holder_offsets = arrays.lengths_to_offsets(_count_holders(all_lengths))
    all_texts = lines["text"].combine_chunks()
    for length_class in length_classes:
        max_edits = rule.edits_for(length_class[-1])
        width = _compute_segment_width(rule, length_class)
        index_range = all_lengths.searchsorted(
            [length_class[0], length_class[-1] + max_edits + 1], sorter=length_order
        )
        line_indices = length_order[slice(*index_range)]
        if not len(line_indices):
            continue
        probe_offsets, distances, zones = _plan_probes(max_edits + 1, width)
        salts = arrays.mix64(zones + (length_class[0] << 32))
        sides = zones % 2
        is_unshifted = distances % width == 0
        segment_indices = 2 * (distances // width) + sides
        relative_starts = np.where(sides, -distances, distances)
        texts = all_texts.take(line_indices)
        for batch_slice in arrays.iter_weighted_batches(
            all_lengths[line_indices], _HASH_BATCH_BYTES
        ):
            offsets, chars = _to_code_points(texts[batch_slice])
            hashes = _hash_substrings(chars, width)
            lengths = np.diff(offsets)
            bounds = np.column_stack([offsets[:-1], offsets[1:] - width])
            edits = np.minimum(rule.edits_for(lengths), max_edits)
            is_own_class = lengths <= length_class[-1]

            # Process lines with the same number of probes as one matrix.
            for first, stop in pairwise(
                arrays.find_run_offsets(edits, is_own_class).tolist()
            ):
                num_probes = probe_offsets[edits[first] + 1]
                run_bounds = bounds[first:stop]
                starts = (
                    run_bounds.take(sides[:num_probes], axis=1)
                    + relative_starts[:num_probes]
                )
                if distances[:num_probes].max() > lengths[first] - width:
                    starts = starts.clip(run_bounds[:, :1], run_bounds[:, 1:])
                is_segment = is_unshifted[:num_probes] & (
                    segment_indices[:num_probes] <= edits[first]
                )
                values = hashes.take(starts) ^ salts[:num_probes]
                holders = holder_offsets[line_indices[batch_slice][first:stop], None]
                if lengths[stop - 1] > _CHARS_PER_ANCHOR:
                    holder_counts = _count_holders(lengths[first:stop, None])
                    holders = holders + (
                        (values >> 32).view(np.int64) * holder_counts >> 32
                    )
                yield Keys(values, holders, is_segment & is_own_class[first])


def _to_code_points(lines: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode strings into offsets and a flat array of code points."""
    _, data = arrays.unpack_binary_array(lines)
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    min_dtype = np.min_scalar_type(chars.max(initial=0))
    return arrays.lengths_to_offsets(pc.utf8_length(lines).to_numpy()), chars.astype(
        min_dtype
    )


def _hash_substrings(chars: np.ndarray, width: int) -> np.ndarray:
    """Compute polynomial hashes of all substrings of length ``width`` using prefix sums.

    A hash collision only adds a candidate.
    """
    powers, inverses = (
        _get_default_hash_powers()
        if len(chars) <= _HASH_BATCH_BYTES
        else _compute_hash_powers(len(chars))
    )
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.multiply(chars, powers[: len(chars)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= inverses[: len(hashes)]
    return hashes


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base from exponent 2, and of its modular inverse from exponent 1."""
    powers = np.full(count, _HASH_BASE, np.uint64).cumprod() * _HASH_BASE
    return powers, np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()


@cache
def _get_default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(_HASH_BATCH_BYTES)


def _compare_in_batches(
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    column: str,
    limit: int,
    rows: pa.Table,
    cell_offsets: np.ndarray,
) -> pa.Table:
    """Apply ``compare`` to whole, sorted cells in batches of about ``limit`` bytes of ``column``."""
    sizes = pc.binary_length(rows[column]).to_numpy().astype(np.int64)
    results = []
    for cell_slice in arrays.iter_weighted_batches(
        np.add.reduceat(sizes, cell_offsets[:-1]), limit
    ):
        start, stop = cell_offsets[[cell_slice.start, cell_slice.stop]]
        offsets = cell_offsets[cell_slice.start : cell_slice.stop + 1] - start
        results.append(compare(_sort_within_cells(rows[start:stop], offsets), offsets))
    return pa.concat_tables(results)


def _generate_initial_candidates(
    rule: NearDuplicateRule, postings: pa.Table, cell_offsets: np.ndarray
) -> pa.Table:
    """Return each line's earliest candidate pairs, plus the postings of cells that may have more."""
    postings = postings.drop_columns(["left_block", "right_block"])
    index = _build_inverted_index(postings, cell_offsets)
    is_open = postings["is_open"].to_numpy()
    entries = np.arange(len(index.rows))
    starts = index.offsets[:-1].repeat(np.diff(index.offsets))
    counts = entries - starts
    counts = np.where(
        is_open[index.rows], counts.clip(max=_MAX_INITIAL_CANDIDATES), counts
    )
    candidate_filter = _make_candidate_filter(
        rule, _unpack_signatures(postings), index.rows, index.is_segment
    )
    matches = _iter_matching_pairs(
        _CandidateRanges(entries, entries, starts, counts),
        candidate_filter,
        _MAX_INITIAL_CANDIDATES + 1,
    )
    pairs = [
        arrays.sorted_distinct(index.rows[a] << 32 | index.rows[b]) for a, b in matches
    ]
    later, earlier = np.divmod(arrays.sorted_distinct(np.concatenate(pairs)), 1 << 32)
    is_initial = arrays.rank_within_runs(later) < _MAX_INITIAL_CANDIDATES

    cell_ids = arrays.offsets_to_parent_indices(cell_offsets)
    is_open = is_open | np.isin(np.arange(len(cell_ids)), later[~is_initial])
    flagged_postings = postings.drop_columns("is_open").append_column(
        "is_open", pa.array(is_open)
    )
    hot_postings = flagged_postings.filter(np.isin(cell_ids, cell_ids[is_open]))
    columns = [
        postings[name].take(side[is_initial])
        for side in (later, earlier)
        for name in POSITION_COLUMNS
    ]
    candidates = pa.table(
        [*columns, is_open[later[is_initial]]],
        names=[*POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS, "is_open"],
    )
    return pa.concat_tables([hot_postings, candidates], promote_options="default")


def _assign_home_groups(
    rule: NearDuplicateRule, postings: pa.Table, cell_offsets: np.ndarray
) -> pa.Table:
    """Assign open lines that have candidates, and those candidates, once each to their cell's home."""
    index = _build_inverted_index(postings, cell_offsets)
    signatures = _unpack_signatures(postings)
    candidates = _find_open_candidates(
        postings["is_open"].to_numpy()[index.rows], index.offsets
    )
    candidate_filter = _make_candidate_filter(
        rule, signatures, index.rows, index.is_segment
    )
    is_paired = np.zeros(len(postings), bool)
    for pairs in _iter_matching_pairs(candidates, candidate_filter, len(postings)):
        is_paired[index.rows[pairs]] = True
    homes = _compute_mode_per_cell(
        signatures["home"][is_paired],
        arrays.offsets_to_parent_indices(cell_offsets)[is_paired],
    )
    paired_postings = postings.select([*POSITION_COLUMNS, "is_open"]).filter(is_paired)
    return paired_postings.add_column(len(POSITION_COLUMNS), "home", pa.array(homes))


def _compute_mode_per_cell(homes: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
    """Return the most frequent home in each row's cell."""
    packed_keys, counts = np.unique(cell_ids << 32 | homes, return_counts=True)
    modes = np.zeros(cell_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(modes, packed_keys >> 32, counts << 32 | packed_keys & 0xFFFFFFFF)
    return modes[cell_ids] & 0xFFFFFFFF


def _find_duplicates_in_cells(
    rule: NearDuplicateRule, lines: pa.Table, cell_offsets: np.ndarray
) -> pa.Table:
    """Return the positions of open lines that match an earlier line in the same cell."""
    candidates = _find_open_candidates(lines["is_open"].to_numpy(), cell_offsets)
    later, _ = np.hstack(
        [*_iter_matching_pairs(candidates, _make_pair_verifier(rule, lines["text"]), 1)]
    )
    return lines.select(POSITION_COLUMNS).take(np.unique(later))


def _sort_within_cells(rows: pa.Table, cell_offsets: np.ndarray) -> pa.Table:
    """Sort the rows of each cell by position, placing an open row before its non-open copy."""
    doc_ids, line_numbers, is_open = (
        rows[name].to_numpy() for name in (*POSITION_COLUMNS, "is_open")
    )
    return rows.take(
        np.lexsort(
            [
                ~is_open,
                line_numbers,
                doc_ids,
                arrays.offsets_to_parent_indices(cell_offsets),
            ]
        )
    )


def _build_inverted_index(
    postings: pa.Table, cell_offsets: np.ndarray
) -> _InvertedIndex:
    byte_offsets, keys = arrays.unpack_binary_array(postings["keys"])
    keys = keys.view(np.int64)
    order = (keys >> 1).argsort(kind="stable")
    keys = keys[order]
    rows = arrays.offsets_to_parent_indices(byte_offsets // 8)[order]
    offsets = arrays.find_run_offsets(
        keys >> 1, arrays.offsets_to_parent_indices(cell_offsets)[rows]
    )
    return _InvertedIndex(offsets, rows, keys & 1 == 1)


def _find_open_candidates(is_open: np.ndarray, offsets: np.ndarray) -> _CandidateRanges:
    """For each open row, return the range of earlier non-open rows in its sorted group."""
    later = np.flatnonzero(is_open)
    num_closed_before = arrays.lengths_to_offsets(~is_open)
    starts = num_closed_before[
        offsets[arrays.offsets_to_parent_indices(offsets)[later]]
    ]
    return _CandidateRanges(
        later, np.flatnonzero(~is_open), starts, num_closed_before[later] - starts
    )


def _iter_matching_pairs(
    candidates: _CandidateRanges, predicate: _PairPredicate, target_matches: int
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs that satisfy ``predicate``.

    Each row's candidates are checked in growing batches until it has at least ``target_matches``.
    """
    yield np.zeros((2, 0), np.int64)
    match_counts = np.zeros(len(candidates.later), np.int64)
    active = np.flatnonzero(candidates.counts)
    num_checked, step = 0, 2 * target_matches
    while len(active):
        starts = candidates.starts[active] + num_checked
        remaining = candidates.counts[active] - num_checked
        batch_counts = np.minimum(remaining, step)
        for range_indices, candidate_indices in arrays.iter_range_batches(
            starts, batch_counts, _PAIR_BATCH_SIZE
        ):
            range_indices = active[range_indices]
            later = candidates.later[range_indices]
            earlier = candidates.earlier[candidate_indices]
            matches = predicate(later, earlier)
            np.add.at(match_counts, range_indices[matches], 1)
            yield np.stack([later[matches], earlier[matches]])
        active = active[(remaining > step) & (match_counts[active] < target_matches)]
        num_checked, step = num_checked + step, 4 * step


def _unpack_signatures(postings: pa.Table) -> np.ndarray:
    return arrays.unpack_binary_array(postings["outline"])[1].view(_SIGNATURE_DTYPE)


def _make_candidate_filter(
    rule: NearDuplicateRule,
    signatures: np.ndarray,
    rows: np.ndarray,
    is_segment: np.ndarray | bool,
) -> _PairPredicate:
    """Build a predicate that prunes pairs of ``rows`` using their signatures.

    A pair passes if the shared key is a segment of the shorter line, and the differences in length
    and character counts are within the edit limit.
    """
    lengths = signatures["length"][rows]
    char_counts = signatures["char_counts"].take(rows, axis=0)
    edit_limits = np.where(is_segment, rule.edits_for(lengths), -1)

    def filter_pairs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        length_diff = lengths[later] - lengths[earlier]
        max_edits = edit_limits[np.where(length_diff >= 0, earlier, later)]
        abs_length_diff = abs(length_diff)
        candidates = np.flatnonzero(abs_length_diff <= max_edits)

        # A substitution changes two character counts by one; an insertion or deletion changes one.
        # Counts wrap around at 256, which can only make lines look more similar.
        count_diffs = char_counts.take(later[candidates], axis=0) - char_counts.take(
            earlier[candidates], axis=0
        )
        l1_distances = np.einsum(
            "ij->i", np.minimum(count_diffs, -count_diffs).astype(np.uint16)
        )
        return candidates[
            l1_distances <= 2 * max_edits[candidates] - abs_length_diff[candidates]
        ]

    return filter_pairs


def _make_pair_verifier(
    rule: NearDuplicateRule, texts: pa.ChunkedArray
) -> _PairPredicate:
    """Build a predicate that selects the pairs of ``texts`` within the allowed edit distance."""
    offsets, chars = _to_code_points(texts)
    lengths = np.diff(offsets)
    signatures = np.zeros(len(texts), _SIGNATURE_DTYPE)
    signatures["length"], signatures["char_counts"] = lengths, _count_char_classes(
        offsets, chars
    )
    candidate_filter = _make_candidate_filter(
        rule, signatures, np.arange(len(texts)), True
    )

    def verify_pairs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        candidates = candidate_filter(later, earlier)
        pairs = np.stack([later[candidates], earlier[candidates]])
        min_lengths = lengths[pairs].min(axis=0)
        is_match = np.zeros(len(candidates), bool)
        for batch_slice in arrays.iter_weighted_batches(
            min_lengths, _VERIFY_BATCH_BYTES
        ):
            max_edits = rule.edits_for(min_lengths[batch_slice])
            is_match[batch_slice] = is_within_edit_distance(
                offsets, chars, *pairs[:, batch_slice], max_edits
            )
        return candidates[is_match]

    return verify_pairs
