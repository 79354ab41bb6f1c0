"""Tests that byte-level BPE encoding matches tiktoken and round-trips through decoding."""

from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm import byte_bpe
from kerbflow.llm.corpus import resolve_tokenizer_path
from tests.llm.support import create_df, generate_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Hello,  world!\n\n  It's 2024; we'll   see .\t\r\n",
    "a\xa0 b  c 　 \x1c d\x85 \x00 é é",
    "日本語のテキスト 😀👍🏽 <|endoftext|> ﻿",
    "a" * 5001 + " " * 3000 + "=" * 4097 + "ab" * 999 + "0" * 777,
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def _build_tiktoken_encoding(vocabulary: byte_bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return _build_tiktoken_encoding(vocabulary)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_ordered_merges_produce_every_token(file):
    vocabulary = byte_bpe.load_vocabulary(resolve_tokenizer_path(file))
    ids = byte_bpe.apply_merges(vocabulary.tokens, vocabulary)
    assert ids.to_pylist() == [[rank] for rank in range(len(vocabulary.tokens))]
    encoded = byte_bpe.encode_texts(pa.array(EDGE_CASE_TEXTS), vocabulary)
    assert encoded.to_pylist() == _build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(EDGE_CASE_TEXTS)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(" \n\t's.1ée\xa0") | st.text(st.characters(max_codepoint=0x2FF)))
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, library, texts):
    ids = byte_bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert byte_bpe.decode_ids(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


def test_encoding_matches_tiktoken_for_first_four_unicode_planes(vocabulary, library):
    chars = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = ["".join(f"{char}'s " for char in chars[start::64]) for start in range(64)]
    ids = byte_bpe.encode_texts(pa.array([*texts, *EDGE_CASE_TEXTS]), vocabulary)
    assert ids.equals(
        pa.array(library.encode_ordinary_batch([*texts, *EDGE_CASE_TEXTS]), ids.type)
    )


def test_column_functions_encode_and_decode_each_row(spark, vocabulary, library):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(4), 200_000),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "ids"
    )
    ids = byte_bpe.encode(F.col("text"), vocabulary)
    round_trip = byte_bpe.encode_and_decode(F.col("text"), vocabulary)
    rows = documents_df.select(
        "text", ids, byte_bpe.decode(ids, vocabulary), round_trip
    ).collect()
    assert len(rows) == len(texts)
    for text, *separate_results, combined_result in rows:
        expected = [library.encode_ordinary(text or ""), (text or "").encode()]
        assert separate_results == list(combined_result) == expected


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    ids_df = create_df(spark, [(None,), ([None, 64],)], "ids array<int>")
    decoded = ids_df.select(byte_bpe.decode(F.col("ids"), vocabulary)).collect()
    assert sorted(row[0] for row in decoded) == [b"", b"a"]
    assert (
        create_df(spark, [])
        .select(byte_bpe.encode(F.col("text"), vocabulary))
        .collect()
        == []
    )
