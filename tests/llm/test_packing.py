"""Tests that packing is lossless and contiguous, and dominance reduction preserves optimality."""

from functools import cache
from math import ceil
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbflow.llm.bin_packing import (
    assign_bins,
    best_fit_decreasing,
    reduce_by_dominance,
)
from kerbflow.llm.corpus import resolve_tokenizer_path
from kerbflow.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows


def _compute_min_bins(sizes: list[int], capacity: int) -> int:
    @cache
    def search(item_idx: int, loads: tuple[int, ...]) -> int:
        if item_idx == len(sizes):
            return len(loads)
        candidates = [
            (*loads[:i], load + sizes[item_idx], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
            if load + sizes[item_idx] <= capacity
        ]
        return min(
            search(item_idx + 1, tuple(sorted(candidate))) for candidate in candidates
        )

    return search(0, ())


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = Random(6)
    items_per_fixed_bin = set()
    for _ in range(500):
        sizes = [
            rng.randint(rng.choice([1, 6]), rng.choice([16, 30])) for _ in range(9)
        ]
        fixed_bins, counts = reduce_by_dominance(np.bincount(sizes, minlength=31))
        remaining_sizes = np.repeat(np.arange(31), counts).tolist()
        assert sorted(
            remaining_sizes + [size for fixed_bin in fixed_bins for size in fixed_bin]
        ) == sorted(sizes)
        assert all(sum(fixed_bin) <= 30 for fixed_bin in fixed_bins)
        assert len(fixed_bins) + _compute_min_bins(
            remaining_sizes, 30
        ) == _compute_min_bins(sizes, 30)
        items_per_fixed_bin |= set(map(len, fixed_bins))
    assert items_per_fixed_bin == {1, 2, 3}


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.bincount([7, 5, 4, 1], minlength=11)) == [
        (7,),
        (5, 4, 1),
    ]


def test_bin_count_is_near_lower_bound_for_large_input():
    sizes = np.random.default_rng(1).lognormal(6.3, 0.9, 20_000).astype(int) % 2048 + 1
    bins, _ = assign_bins(sizes, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert bins.max() + 1 <= 1.002 * ceil(sizes.sum() / 2048)


def test_oversized_item_raises_value_error():
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_bins(np.array([9]), 8)


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_piece_at_its_assigned_offset(spark, file, by_word):
    rng = Random(3)
    texts = [
        None,
        "",
        " \n",
        "a " * 62 + "a",
        "a " * 63 + "a",
        generate_text(rng, 9000),
    ]
    texts += ["It's ΟΔΟΣ é ́x İ\xa0b\x1cc 😀 12,5 <|endoftext|>end 's"] * 2
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(80)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected.append((doc_id, start // 64, start, len(piece), piece.tobytes()))

    documents_df = with_conflicting_columns(create_df(spark, rows), "ids", "length")
    pieces_df = tokenize_into_pieces(
        documents_df, resolve_tokenizer_path(file), 64, by_word=by_word
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row", "shard", "offset"), 64, 200
    )
    packed_rows = collect_sorted_rows(
        packed_df.select(*pieces_df.columns, "sequence_id", "offset")
    )
    assert sorted((row[:5] for row in packed_rows), key=repr) == sorted(
        expected, key=repr
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    assert len({row[5:] for row in packed_rows}) == len(packed_rows)
    for *_, length, ids, sequence_id, offset in packed_rows:
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids


def test_pieces_with_skewed_doc_id_are_distributed_across_shards(spark):
    rows = [(max(i, 999), 0, i % 60 + 1) for i in range(3000)]
    pieces_df = create_df(spark, rows, "doc_id long, piece int, length long")
    packed_rows = collect_sorted_rows(pack_pieces(pieces_df, 64, shard_pieces=100))
    assert sorted(row[:3] for row in packed_rows) == sorted(rows)
    *_, lengths, sequence_ids, offsets = np.array(packed_rows).T
    assert (
        len(set(zip(sequence_ids, offsets))) == len(rows)
        and (offsets + lengths).max() <= 64
    )
    assert np.bincount(sequence_ids >> 32).max() <= 200


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    pieces_df = tokenize_into_pieces(
        create_df(spark, rows),
        resolve_tokenizer_path("word_bpe_49k.json"),
        by_word=True,
    )
    assert collect_sorted_rows(pack_pieces(pieces_df)) == [
        (1, 0, 0, 1, bytes(4), 0, 0)
    ] * len(rows)
