"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of the shingles, two similar sets share a shingle in their prefixes.
A candidate pair must pass this filter under several orderings before it is verified (Rong et
al., "Efficient and scalable processing of string similarity join", TKDE 2013).

1. Count shingle frequencies across the corpus. Every ordering starts with the shingles that occur
   once, and documents with too many of them are pruned immediately. The first ordering sorts the
   rest by ascending frequency; the others sort them randomly.
2. Deduplicate identical sets into a single item.
3. Assign each shingle an *anchor*: the smallest item id with that shingle in its first prefix.
   Group items by anchor, so near-duplicates are compared a few times instead of once per shingle.
4. Within each group, intersect the filters and verify the remaining candidates. To avoid double
   counting, a pair is counted only at the anchor of its first common shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support import arrays
from kerbflow.llm.support.cells import (
    compute_block_fraction,
    assign_all_pairs_cells,
    map_cells,
)
from kerbflow.llm.support.documents import select_valid_texts, deduplicate_texts_by_id
from kerbflow.llm.support.key_counts import FrequencyLevelLookup, map_with_key_counts
from kerbflow.llm.support.links import (
    LINK_COUNTS_SCHEMA,
    Pairs,
    aggregate_linked_items,
    count_links,
    to_link_counts_table,
)
from kerbflow.llm.support.scratch import ScratchDirectory

# A token packs a shingle's frequency level (high bits) and hash (low bits), so rare ones sort first.
_HASH_BITS = 58
_WORD_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_TOKENS = 256_000
_VERIFY_BATCH_WORDS = 1 << 20

_SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, prefix_length int, shared array<long>"


@dataclass(frozen=True)
class _JoinConfig:
    words: int
    percent: int
    orders: int


def find_jaccard_components(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    orders: int = 3,
    block_rows: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than
    ``words`` words yields a single shingle. Shingles are compared by 58-bit hashes.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``; other columns are ignored. Null or blank
            texts have no shingles and no links. Texts are never truncated. Rows with a null id are
            dropped, and duplicate ids keep the text that sorts first by code point.
        words: Number of words per shingle.
        percent: Inclusive similarity threshold, as a percentage.
        orders: Number of orderings used to filter candidates. Affects performance, not the result.
        block_rows: Anchor groups with more items than this are split across multiple tasks.

    Returns:
        One row per document (empty for empty input) with ``doc_id``, ``n_shingles``,
        ``component_id`` (the smallest id in its connected component, possibly its own) and
        ``n_links`` (the number of other documents directly linked to it, including exact duplicates).
    """
    if words < 1 or orders < 1 or not 0 < percent <= 100:
        raise ValueError(
            "words and orders must be positive, and percent from 1 to 100."
        )
    rule = _JoinConfig(words, percent, orders)
    texts = select_valid_texts(documents)

    def get_shingle_hashes(chunk: pa.Table) -> np.ndarray:
        return _hash_shingles(deduplicate_texts_by_id(chunk)[1], words)[1]

    with ScratchDirectory(documents.sparkSession, "jaccard_join") as scratch:
        shingle_sets = scratch.step(
            map_with_key_counts(
                texts,
                get_shingle_hashes,
                partial(_build_shingle_sets, rule),
                _SHINGLE_SETS_SCHEMA,
            )
        )
        candidates = shingle_sets.filter(F.col("prefix_length") > 0).withColumnRenamed(
            "doc_id", "item"
        )
        fingerprint_groups = scratch.step(
            candidates.groupBy("fingerprint").agg(
                F.min("item").alias("item"), F.count("*").alias("copies")
            )
        )
        items = scratch.step(
            candidates.join(fingerprint_groups, ["item", "fingerprint"]).drop(
                "fingerprint"
            )
        )

        members = scratch.step(_explode_by_anchor(items, percent, scratch))
        block_fraction = compute_block_fraction(
            F.col("n_shingles"), _BLOCK_TOKENS, block_rows
        )
        cell_assignments = assign_all_pairs_cells(
            members, ["anchor"], ["item"], block_fraction, scratch
        )
        cell_items = cell_assignments.join(items.drop("n_shingles"), "item")
        link_counts = map_cells(
            cell_items, ["anchor"], partial(_compare_cells, rule), LINK_COUNTS_SCHEMA
        )

        components = fingerprint_groups.join(
            aggregate_linked_items(link_counts, scratch), "item", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        return scratch.result(
            shingle_sets.join(components, "fingerprint", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("component", "item", "doc_id").alias("component_id"),
                n_links.alias("n_links"),
            )
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's shingles, including duplicates."""
    offsets, word_ids, vocabulary = arrays.split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that one with too few words still produces a full shingle.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(offsets[-1] + shingle_size * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = word_hashes[word_ids]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        hashes = hashes * _WORD_MULTIPLIER + padded[i : i + len(hashes)]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return arrays.lengths_to_offsets(counts), arrays.mix64(
        hashes[arrays.concat_ranges(starts, counts)]
    )


def _build_shingle_sets(
    rule: _JoinConfig, chunk: pa.Table, levels_of: FrequencyLevelLookup
) -> pa.Table:
    """Build one ``_SHINGLE_SETS_SCHEMA`` row per document.

    ``shared`` holds the tokens that may occur elsewhere, sorted by the first ordering. Its first
    ``prefix_length`` tokens form the prefix. If that is empty, no match is possible and it is null.
    """
    ids, texts = deduplicate_texts_by_id(chunk)
    offsets, hashes = _hash_shingles(texts, rule.words)
    levels = levels_of(hashes).astype(np.int64)
    tokens = levels << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).astype(np.int64)

    sizes = []
    fingerprints = []
    prefix_lengths = []
    shared = []
    for start, end in pairwise(offsets.tolist()):
        doc_tokens = arrays.sorted_distinct(tokens[start:end])
        shared_tokens = doc_tokens[doc_tokens.searchsorted(1 << _HASH_BITS) :]
        min_overlap = max(1, -(-len(doc_tokens) * rule.percent // 100))
        sizes.append(len(doc_tokens))
        fingerprints.append(xxhash.xxh3_128_digest(doc_tokens))
        prefix_lengths.append(max(0, len(shared_tokens) - min_overlap + 1))
        shared.append(shared_tokens if prefix_lengths[-1] else None)
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _explode_by_anchor(
    items: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per item and ``anchor``, with that anchor's prefix tokens in ``anchored``."""
    prefix = F.slice("shared", 1, F.col("prefix_length"))
    postings = items.select(
        "item", "n_shingles", F.size("shared").alias("n_shared"), prefix.alias("prefix")
    ).select(
        "item", "n_shingles", "n_shared", F.posexplode("prefix").alias("place", "token")
    )

    # Positional filter: a pair's smaller set needs enough tokens left to match a set of its own size.
    n_remaining = (F.col("n_shared") - F.col("place")).cast("long")
    could_be_smaller = n_remaining * (100 + percent) >= F.col("n_shingles") * (
        2 * percent
    )
    passes_length_filter = F.min("n_shingles") * 100 >= F.max("n_shingles") * percent
    has_pair = (F.count("*") > 2) | ((F.count("*") == 2) & passes_length_filter)
    anchors = postings.groupBy("token").agg(
        F.min("item").alias("anchor"),
        (has_pair & F.max(could_be_smaller)).alias("may_link"),
    )
    return (
        postings.join(
            scratch.step(anchors.filter("may_link").drop("may_link")), "token"
        )
        .groupBy("anchor", "item", "n_shingles")
        .agg(F.collect_list("token").alias("anchored"))
    )


def _compare_cells(
    rule: _JoinConfig, members: pa.Table, cell_offsets: np.ndarray
) -> pa.Table:
    columns = ("item", "copies", "n_shingles", "prefix_length", "on_left", "on_right")
    items, copies, sizes, prefix_lengths, on_left, on_right = (
        members[c].to_numpy() for c in columns
    )
    token_offsets, tokens = arrays.unpack_list_array(members["shared"])
    anchored_offsets, anchored_tokens = arrays.unpack_list_array(members["anchored"])

    def count_cell_links(start: int, end: int) -> np.ndarray:
        cell_slice = slice(start, end)
        cell = _Cell(
            token_offsets[start : end + 1] - token_offsets[start],
            tokens[token_offsets[start] : token_offsets[end]],
            anchored_tokens[anchored_offsets[start] : anchored_offsets[end]],
        )
        left, right = cell.sharing_prefixes(prefix_lengths[cell_slice], rule.orders)
        belongs_to_cell = on_left[cell_slice][left] & on_right[cell_slice][right]
        belongs_to_cell &= ~on_right[cell_slice][left] | (left < right)
        links = cell.verified(
            left[belongs_to_cell],
            right[belongs_to_cell],
            sizes[cell_slice],
            rule.percent,
        )
        return count_links(items[cell_slice], copies[cell_slice], links)

    return to_link_counts_table(
        count_cell_links(*bounds) for bounds in pairwise(cell_offsets.tolist())
    )


class _Cell:
    """The shared tokens of a cell's members, dictionary-encoded by rank in the first ordering."""

    def __init__(
        self, offsets: np.ndarray, tokens: np.ndarray, anchored_tokens: np.ndarray
    ) -> None:
        self.members = len(offsets) - 1
        self.offsets = offsets
        self.owners = arrays.offsets_to_parent_indices(offsets)
        self.vocabulary, self.numbers = np.unique(tokens, return_inverse=True)
        self.is_anchored = np.zeros(len(self.vocabulary), bool)
        self.is_anchored[self.vocabulary.searchsorted(anchored_tokens)] = True

    def sharing_prefixes(self, prefix_lengths: np.ndarray, orders: int) -> Pairs:
        """Return the pairs, in both directions, whose prefixes overlap under every ordering."""
        prefix_indices = arrays.concat_ranges(self.offsets[:-1], prefix_lengths)
        starts = arrays.lengths_to_offsets(prefix_lengths)[:-1]
        candidate_bits = ~np.uint64(0)
        for order in range(orders):
            distinct_ranks, posting_indices = np.unique(
                self._ranks(order)[prefix_indices], return_inverse=True
            )
            postings = arrays.build_bit_matrix(
                posting_indices,
                self.owners[prefix_indices],
                len(distinct_ranks),
                self.members,
            )
            if order == 0:
                postings[~self.is_anchored[distinct_ranks]] = 0
            candidate_bits = candidate_bits & np.bitwise_or.reduceat(
                postings[posting_indices], starts
            )
        return np.unpackbits(
            candidate_bits.view(np.uint8), axis=1, bitorder="little"
        ).nonzero()

    def verified(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, percent: int
    ) -> Iterator[Pairs]:
        """Yield pairs that meet the threshold and whose first common token has this cell's anchor."""
        is_common = np.bincount(self.numbers) > 1
        token_mask = is_common[self.numbers]
        columns = (np.cumsum(is_common) - 1)[self.numbers[token_mask]]
        bits = arrays.build_bit_matrix(
            self.owners[token_mask], columns, self.members, int(is_common.sum())
        )
        is_anchored = self.is_anchored[is_common]

        batch_size = max(1, _VERIFY_BATCH_WORDS // bits.shape[1])
        for start in range(0, len(left), batch_size):
            left_batch = left[start : start + batch_size]
            right_batch = right[start : start + batch_size]
            intersection = bits[left_batch] & bits[right_batch]
            overlap = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
            is_similar = 100 * overlap >= percent * (
                sizes[left_batch] + sizes[right_batch] - overlap
            )
            is_link = is_similar & is_anchored[_find_lowest_set_bits(intersection)]
            yield left_batch[is_link], right_batch[is_link]

    def _ranks(self, order: int) -> np.ndarray:
        """Return each member's token ranks under the given ordering, sorted ascending."""
        if order == 0:
            return self.numbers
        ranks = arrays.mix64(self.vocabulary ^ order).argsort().argsort()
        return np.sort(self.owners * len(ranks) + ranks[self.numbers]) % len(ranks)


def _find_lowest_set_bits(rows: np.ndarray) -> np.ndarray:
    """Return the position of the lowest set bit in each row of 64-bit words."""
    first_word = (rows != 0).argmax(axis=1)
    word = rows[np.arange(len(rows)), first_word]
    return 64 * first_word + np.bitwise_count(~word & (word - 1))
