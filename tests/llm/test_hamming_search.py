"""Tests for multi-index Hamming search against brute-force k-nearest-neighbour search."""

from math import nan
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.hamming_search import find_nearest_codes, binarize_vector
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows

CODES_SCHEMA = "id long, code binary"


def _brute_force_knn(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    def find_nearest(code: bytes) -> list[tuple[int, int]]:
        query_bits = int.from_bytes(code)
        return sorted(
            ((query_bits ^ int.from_bytes(c)).bit_count(), code_id)
            for code_id, c in corpus
        )[:k]

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, code in queries
        for rank, (distance, neighbour_id) in enumerate(find_nearest(code), start=1)
    ]


@pytest.mark.parametrize(("width", "k", "shard_rows"), [(8, 10, 250_000), (13, 3, 150)])
def test_knn_is_exact_with_ties_and_many_duplicates(spark, width, k, shard_rows):
    rng = Random(width)
    hot_code = rng.randbytes(width)
    near_duplicates = [
        (int.from_bytes(hot_code) ^ 1 << bit).to_bytes(width)
        for bit in range(8 * width)
    ]
    codes = (
        [rng.randbytes(width) for _ in range(900)] + [hot_code] * 500 + near_duplicates
    )
    corpus = list(enumerate(rng.sample(codes, len(codes))))
    queries = [*corpus[::20], (9999, rng.randbytes(width))]
    result_df = find_nearest_codes(
        create_df(spark, queries, CODES_SCHEMA),
        create_df(spark, corpus, CODES_SCHEMA),
        k,
        shard_rows,
    )
    assert collect_sorted_rows(result_df) == _brute_force_knn(queries, corpus, k)


def test_corpus_smaller_than_k_returns_each_valid_id_once(spark):
    rows = [
        (1, b"\0"),
        (1, b"\0"),
        (1, b"\7"),
        (2, b"\xff"),
        (3, None),
        (None, b"\0"),
        (4, b""),
    ]
    codes_df = with_conflicting_columns(
        create_df(spark, rows, CODES_SCHEMA), "distance", "segment", "nearest"
    )
    result_df = find_nearest_codes(codes_df.filter("id = 1"), codes_df)
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 0), (1, 2, 4, 0), (1, 3, 2, 8)]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    codes_df = create_df(spark, [(1, b"ab")], CODES_SCHEMA)
    empty_df = create_df(spark, [], CODES_SCHEMA)
    assert (
        collect_sorted_rows(find_nearest_codes(codes_df, empty_df))
        == collect_sorted_rows(find_nearest_codes(empty_df, codes_df))
        == []
    )


def test_binarize_vector_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0], [0.0, -1.0, nan, None, 2.0, 0.0, 0.0, 3.0, 4.0]]
    vectors_df = create_df(spark, enumerate(vectors), "id long, vector array<float>")
    codes = collect_sorted_rows(
        vectors_df.select("id", binarize_vector(F.col("vector")).alias("code"))
    )
    assert [code for _, code in codes] == [None, None, b"\x80", b"\x09\x80"]
