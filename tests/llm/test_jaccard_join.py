"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from kerbflow.llm.jaccard_join import find_jaccard_components
from tests.llm.support import (
    WORDS,
    apply_random_edits,
    create_df,
    compute_degrees_and_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows


def _brute_force_jaccard_join(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = dict(enumerate(get_shingles(text or "") for text in texts))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    node_stats = compute_degrees_and_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            node_stats[doc_id][1],
            node_stats[doc_id][0],
        )
        for doc_id in shingle_sets
    ]


def _generate_corpus() -> list[str | None]:
    rng = Random(2)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one two",
        "ONE\x0btwo ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "x " * 9,
        "x " * 5,
        "x " * 4,
        long_text,
        long_text + " and more",
        *[passage] * 40,
    ]
    texts += [f"{generate_text(rng, rng.randint(1, 25))} {passage}" for _ in range(60)]
    for num_words, num_variants in [(120, 90), (30, 20), (300, 5), (12, 10)]:
        variants = [generate_text(rng, num_words).split()]
        for _ in range(num_variants):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 2), WORDS)
            )
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "orders", "block_rows"),
    [(5, 80, 3, 512), (5, 80, 1, 7), (2, 55, 5, 16)],
)
def test_degrees_and_components_match_brute_force(
    spark, width, percent, orders, block_rows
):
    texts = _generate_corpus()
    result_df = find_jaccard_components(
        create_df(spark, enumerate(texts)), width, percent, orders, block_rows
    )
    assert collect_sorted_rows(result_df) == _brute_force_jaccard_join(
        texts, width, percent
    )


def test_threshold_is_inclusive_with_edge_case_ids_and_conflicting_columns(spark):
    rows = [
        (-5, "a b c d e f g h"),
        (2**62, "a b c d e f g h i"),
        (2**62, "a b c d e f g h i"),
        (3, "a b c d e f g"),
        (3, "z"),
        (None, "a b c d e f g"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "chunk", "item", "component_id"
    )
    actual = collect_sorted_rows(find_jaccard_components(documents_df))
    assert actual == [(-5, 4, -5, 1), (3, 3, 3, 0), (2**62, 5, -5, 1)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(find_jaccard_components(create_df(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]
