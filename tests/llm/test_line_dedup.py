"""Tests for line deduplication against brute-force comparison with all earlier lines."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import edit_distance, near_lines
from kerbflow.llm.edit_distance import is_within_edit_distance
from kerbflow.llm.line_dedup import deduplicate_lines
from kerbflow.llm.support.arrays import lengths_to_offsets
from tests.llm.support import (
    apply_random_edits,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import get_physical_plan


def _is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def _is_near_duplicate(left: str, right: str, edits: int) -> bool:
    min_length = min(len(left), len(right))
    return min_length >= 30 and _is_within_edit_distance(
        left, right, max(edits, min_length // 20)
    )


def _brute_force_line_dedup(texts: list[str | None], edits: int) -> list[tuple]:
    line_counts = Counter(
        line.strip() for text in texts for line in (text or "").split("\n")
    )
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        output_lines = []
        unique_lines = []
        num_exact_dups = 0
        num_near_dups = 0
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\r\v\f")
            if (
                0 < len(stripped) < 10
                and stripped in seen
                and line_counts[stripped] == 2
            ):
                output_lines.append(line)
            elif stripped and stripped in seen:
                num_exact_dups += 1
            elif any(_is_near_duplicate(stripped, s, edits) for s in seen):
                num_near_dups += 1
            else:
                output_lines.append(line)
                unique_lines.append(line)
            seen.add(stripped)
        if not "".join(unique_lines).strip():
            output_lines, num_exact_dups = unique_lines, num_exact_dups + len(
                output_lines
            ) - len(unique_lines)
        rows.append(
            (doc_id, text and "\n".join(output_lines), num_exact_dups, num_near_dups)
        )
    return rows


@pytest.mark.parametrize("edits", [0, 1, 3, 7, 31, 32])
def test_banded_edit_distance_matches_full_dp_table(edits):
    rng = Random(edits)
    strings = []
    for _ in range(400):
        original = rng.choices("ab", k=rng.choice([1, 5, 31, 32, 33, 90]))
        strings += [
            "".join(original),
            "".join(
                apply_random_edits(rng, original, rng.randint(0, 2 * edits + 2), "abc")
            ),
        ]
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    chars = np.frombuffer("".join(strings).encode(), np.uint8)
    left_idx = np.arange(0, len(strings), 2)
    expected = [
        _is_within_edit_distance(strings[i], strings[i + 1], edits) for i in left_idx
    ]
    assert (
        is_within_edit_distance(offsets, chars, left_idx, left_idx + 1, edits).tolist()
        == expected
    )
    assert len(set(expected)) == 2


def test_edit_distance_supports_large_per_pair_thresholds(spark):
    rng = Random(5)
    originals = [rng.choices("ab", k=rng.choice([1, 40, 600])) for _ in range(200)]
    pairs = [
        (
            "".join(original),
            "".join(apply_random_edits(rng, original, rng.randint(0, 200), "abc")),
        )
        for original in originals
    ]
    rows = (
        create_df(spark, pairs, "a string, b string")
        .select("*", F.levenshtein("a", "b"))
        .collect()
    )
    strings = [text for row in rows for text in row[:2]]
    distances = np.array([r[2] for r in rows])
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    chars = np.frombuffer("".join(strings).encode(), np.uint8)
    left_idx = np.arange(0, len(strings), 2)
    assert is_within_edit_distance(
        offsets, chars, left_idx, left_idx + 1, distances
    ).all()
    assert not is_within_edit_distance(
        offsets, chars, left_idx, left_idx + 1, distances - 1
    ).any()
    assert distances.max() > 100


@pytest.mark.parametrize(("edits", "block_rows"), [(3, 1024), (2, 5)])
def test_removes_lines_matching_an_earlier_line(spark, edits, block_rows):
    rng = Random(7)
    base_lines = [
        generate_text(rng, rng.choice([1, 2, 4, 5, 5, 12])) for _ in range(14)
    ] + ["", "=" * 40]

    def generate_line() -> str:
        chars = apply_random_edits(
            rng, rng.choice(base_lines), rng.choice([0, 0, 1, 2, 3, 4, 6]), "aé😀 "
        )
        return "".join(chars) + rng.choice(["", "", "\r"])

    texts = [
        None,
        "",
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 7)))
            for _ in range(90)
        ),
    ]
    deduped_df = deduplicate_lines(
        create_df(spark, enumerate(texts)), edits, block_rows=block_rows
    )
    assert collect_sorted_rows(deduped_df) == _brute_force_line_dedup(texts, edits)


def test_removes_short_duplicate_line_if_frequent_or_only_remaining_content(spark):
    original = "Menu\nThe first article.\n\nYes."
    texts = [
        original,
        original,
        "Menu\nThe second one.\nNo.\n|",
        "|\nNo.\n\nA third.\n|",
    ]
    assert collect_sorted_rows(
        deduplicate_lines(create_df(spark, enumerate(texts)))
    ) == [
        (0, original, 0, 0),
        (1, "", 3, 0),
        (2, "The second one.\nNo.\n|", 1, 0),
        (3, "No.\n\nA third.", 2, 0),
    ]


def test_long_lines_match_with_one_changed_word_or_five_percent_edits(spark):
    rng = Random(2)
    words = generate_text(rng, 87).split()
    long_line = generate_text(rng, 300)[:2000]
    texts = [
        " ".join(words),
        " ".join([*words[:40], "otherwise", *words[41:]]),
        long_line,
    ]
    # Synthetic variants with 100 and 101 substitutions: at and just over the threshold.
    texts.append(
        "".join("#" if i % 20 == 5 else char for i, char in enumerate(long_line))
    )
    texts.append("%" + texts[-1].replace("#", "%")[1:])
    deduped_df = deduplicate_lines(create_df(spark, enumerate(texts)))
    assert [num_near_dups for *_, num_near_dups in collect_sorted_rows(deduped_df)] == [
        0,
        1,
        0,
        1,
        0,
    ]


def test_near_duplicates_match_brute_force_across_line_lengths(spark, monkeypatch):
    monkeypatch.setattr(near_lines, "_SMALLEST_WAVE_CHARS", 1)
    rng = Random(3)
    texts = set()
    for length in (31, 41, 55, 74, 80, 99, 133, 178, 238, 318, 425, 567, 757):
        line = generate_text(rng, 200)[:length]
        max_edits = max(3, length // 20)
        for alphabet in ("aé😀", "k") * 7:
            texts.add(
                "".join(
                    apply_random_edits(
                        rng, line, rng.randint(max_edits // 3, max_edits), alphabet
                    )
                ).strip()
            )
        texts |= {line.strip(), "#" * max_edits + line.strip(), line + "%" * max_edits}
    documents_df = create_df(spark, enumerate(rng.sample(sorted(texts), len(texts))))
    min_length = F.least(F.length("text"), F.length("other"))
    pairs_df = documents_df.join(
        documents_df.toDF("earlier", "other"), F.col("earlier") < F.col("doc_id")
    )
    is_near_dup = F.levenshtein("text", "other") <= F.greatest(
        F.lit(3), F.floor(min_length / 20)
    )
    expected = collect_sorted_rows(
        pairs_df.filter((min_length >= 30) & is_near_dup).select("doc_id").distinct()
    )
    deduped_df = deduplicate_lines(documents_df)
    assert (
        collect_sorted_rows(deduped_df.filter("n_near_lines > 0").select("doc_id"))
        == expected
    )
    assert len(texts) / 4 < len(expected) < len(texts) * 3 / 4


@pytest.mark.parametrize("block_rows", [1024, 32])
def test_hot_bucket_is_fully_searched_without_materializing_all_pairs(
    spark, monkeypatch, block_rows
):
    pair_counts = []
    original_verified = near_lines._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_lines, "_verified", spy_verified)
    rng = Random(4)
    # Synthetic lines: a shared prefix plus permutations of the same letters, then near duplicates.
    prefix = generate_text(rng, 30)[:60]
    letters = "abcdefghijklmnopqrstuvwxyz" * 2
    texts = [prefix + "".join(rng.sample(letters, len(letters))) for _ in range(150)]
    texts += [
        f"{text[:70]}#{text[71:85]}#{text[86:100]}#{text[101:]}"
        for text in texts[100:120]
    ]
    deduped_df = deduplicate_lines(
        create_df(spark, enumerate(texts)), block_rows=block_rows
    )
    assert [num_near_dups for *_, num_near_dups in collect_sorted_rows(deduped_df)] == [
        0
    ] * 150 + [1] * 20
    assert sum(pair_counts) < 5 * len(texts)


def test_near_duplicate_cluster_produces_few_intermediate_rows_per_line(
    spark, monkeypatch
):
    row_counts = []
    original_map_cells = near_lines.map_cells

    def spy_map_cells(*args):
        result_df = original_map_cells(*args)
        if "home" in result_df.columns:
            row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(near_lines, "map_cells", spy_map_cells)
    rng, num_lines = Random(8), 240
    # Synthetic variants of one line, with pairwise edit distances close to the threshold.
    line = generate_text(rng, 120)[:400]
    texts = [
        "".join(apply_random_edits(rng, line, rng.randint(9, 16), "aeiou")).strip()
        for _ in range(num_lines)
    ]
    lengths, (later_idx, earlier_idx) = np.array(
        list(map(len, texts))
    ), np.tril_indices(num_lines, -1)
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    max_edits = np.minimum(lengths[later_idx], lengths[earlier_idx]) // 20
    expected = set(
        later_idx[
            is_within_edit_distance(
                lengths_to_offsets(lengths), chars, later_idx, earlier_idx, max_edits
            )
        ]
    )
    deduped_df = deduplicate_lines(create_df(spark, enumerate(texts)))
    assert {
        doc_id
        for doc_id, *_, num_near_dups in collect_sorted_rows(deduped_df)
        if num_near_dups
    } == expected
    assert 0 < len(expected) < num_lines - 1
    assert 0 < sum(row_counts) < 10 * num_lines


def test_long_shifted_or_unrelated_strings_skip_diagonal_search(monkeypatch):
    pair_counts = []
    original_reaches_end = edit_distance._reaches_end

    def spy_reaches_end(chars, pairs):
        pair_counts.append(pairs.shape[1])
        return original_reaches_end(chars, pairs)

    monkeypatch.setattr(edit_distance, "_reaches_end", spy_reaches_end)
    rng = Random(6)
    base_text = generate_text(rng, 900)[:3000]
    unrelated_text = generate_text(rng, 900)[:3000]
    # Synthetic variant shifted by 31 characters, for an edit distance of 62.
    strings = [base_text + "%" * 31, "#" * 31 + base_text, unrelated_text]
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    chars = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    pairs = np.array([[0, 0, 0], [1, 1, 2]])
    max_edits = np.array([62, 61, 150])
    assert is_within_edit_distance(offsets, chars, *pairs, max_edits).tolist() == [
        True,
        False,
        False,
    ]
    assert sum(pair_counts) == 0


def test_diagonal_search_exits_early_when_edit_budget_covers_remainder(monkeypatch):
    calls = []
    original_common_run = edit_distance._common_run

    def spy_common_run(*args):
        calls.append(1)
        return original_common_run(*args)

    monkeypatch.setattr(edit_distance, "_common_run", spy_common_run)
    # Synthetic strings: one repeated word, with different first and last characters.
    strings = ["A" + " the" * 5000 + ".", "I" + " the" * 5200 + "!"]
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    chars = np.frombuffer("".join(strings).encode(), np.uint8)
    assert is_within_edit_distance(
        offsets, chars, np.array([0]), np.array([1]), 802
    ).all()
    assert len(calls) < 10
    assert not is_within_edit_distance(
        offsets, chars, np.array([0]), np.array([1]), 801
    ).any()


def test_result_plan_has_no_sort_when_doc_ids_are_unique(spark):
    texts = ["\t\v Page heading\f\r\n \v\nOwn.", "Page heading\n\f\n\xa0Page heading"]
    deduped_df = deduplicate_lines(create_df(spark, enumerate(texts)))
    assert collect_sorted_rows(deduped_df) == [
        (0, texts[0], 0, 0),
        (1, "\f\n\xa0Page heading", 1, 0),
    ]
    assert "Sort " not in get_physical_plan(deduped_df)


def test_handles_large_documents_edge_case_ids_and_conflicting_columns(spark):
    long_line = generate_text(Random(1), 80_000)
    repeated_line = "the same line again"
    rows = [
        (1, long_line),
        (1, long_line),
        (1, "~ a later text with the same id"),
        (
            2,
            f"Yes.\n{long_line[:9000]}#{long_line[9000:12_000]}{long_line[12_001:]}\nYes.",
        ),
        (3, "\n".join([repeated_line] * 30_000)),
        (None, repeated_line),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "row", "near", "n_near_lines"
    )
    deduped_df = deduplicate_lines(documents_df)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "row",
        "near",
        "n_near_lines",
        "n_repeated_lines",
    ]
    assert collect_sorted_rows(deduped_df) == [
        (1, long_line, "clash", "clash", 0, 0),
        (2, "Yes.\nYes.", "clash", "clash", 1, 0),
        (3, repeated_line, "clash", "clash", 0, 29_999),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(deduplicate_lines(create_df(spark, rows))) == [
        (*row, 0, 0) for row in rows
    ]
