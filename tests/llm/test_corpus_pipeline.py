"""Tests that every pipeline stage is applied and clean documents pass through unchanged.

All documents, including the toxic phrases and the secret, are synthetic.
"""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbflow.llm.corpus import DOCUMENT_COLUMNS, resolve_tokenizer_path
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_rng = Random(8)
CLEAN_TEXTS = {doc_id: generate_text(_rng, 150) for doc_id in range(60)}
TOXIC_TEXTS = {
    doc_id: f"{generate_text(_rng, 70)} you idiot {generate_text(_rng, 70)}"
    for doc_id in range(100, 130)
}
EDGE_CASE_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: f"{CLEAN_TEXTS[1]}\nA line of its own.",
    202: f"{CLEAN_TEXTS[2]} and a few more words",
    203: "The password = hunter2222 was here.",
    204: None,
    205: "",
    206: generate_text(_rng, 30_000),
    207: CLEAN_TEXTS[4].replace(" ", "\t"),
}
EXPECTED_TEXTS = {
    **CLEAN_TEXTS,
    201: "A line of its own.",
    203: "The [ASSIGN] was here.",
    **{doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id in (204, 205, 206)},
}


def _make_document_rows(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = _make_document_rows(CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS)
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in CLEAN_TEXTS | TOXIC_TEXTS
    ]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_packed_token_ids_match_cleaned_documents(spark, corpus_dir):
    ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)["doc_id", "piece", "ids"]
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in EXPECTED_TEXTS.items()
    }


def test_cleaning_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir):
    edge_case_df = create_df(
        spark,
        _make_document_rows({3: CLEAN_TEXTS[3], None: "No id."}),
        DOCUMENTS_SCHEMA,
    )
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_cols = ("score", "n_near_lines", "component_id", "secrets")
        cleaned_df = stage(
            spark,
            with_conflicting_columns(
                documents_df.union(edge_case_df), *conflicting_cols
            ),
            corpus_dir,
        )
        assert (
            cleaned_df.dtypes == documents_df.dtypes
            and tuple(cleaned_df.columns) == DOCUMENT_COLUMNS
        )
        documents_df = create_df(
            spark, collect_sorted_rows(cleaned_df), DOCUMENTS_SCHEMA
        )
    assert collect_sorted_rows(
        documents_df.exceptAll(edge_case_df)
    ) == _make_document_rows(EXPECTED_TEXTS)


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect()
            == []
        )
