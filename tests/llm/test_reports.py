"""Validate reports on the sample tables against SQL, public tokenizers and held-out labels."""

import re
import zlib
from hashlib import sha256
from html import unescape
from math import ceil

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from kerbflow.llm import reports
from kerbflow.llm.corpus import resolve_tokenizer_path
from kerbflow.sql_specs import build_spec_sql
from tests.support.comparing import assert_results_equal


def _joined(result_df, data_dir: str, table: str) -> pd.DataFrame:
    source_pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    joined_pdf = source_pdf.merge(
        result_df.toArrow().to_pandas(), on=source_pdf.columns[0]
    )
    assert len(joined_pdf) >= len(source_pdf)
    return joined_pdf


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", ["nearest_embeddings", "similar_documents", "similar_embeddings"]
)
def test_report_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(build_spec_sql(job)).to_arrow_table()
    assert_results_equal(getattr(reports, job)(spark, sample_dir), expected)


def test_extracted_page_text_matches_article_content(spark, sample_dir):
    for page in _joined(
        reports.extract_page_texts(spark, sample_dir), sample_dir, "pages"
    ).itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_token_digests_match_public_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    round_trips_pdf = _joined(
        reports.summarize_token_round_trips(spark, sample_dir), sample_dir, "documents"
    )
    for row in round_trips_pdf.itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            _sha256_hex(" ".join(map(str, ids))),
        )
        assert row.decoded_sha256 == _sha256_hex(row.text)


def test_packing_has_correct_checksums_and_near_minimal_sequence_count(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    chunks_pdf = _joined(
        reports.pack_corpus(spark, sample_dir), sample_dir, "documents"
    )
    for row in chunks_pdf.itertuples():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunk_ids = ids[row.start : row.start + 2048]
        assert (row.length, row.ids_crc32) == (len(chunk_ids), zlib.crc32(chunk_ids))
    assert chunks_pdf.sequence_id.nunique() <= ceil(chunks_pdf.length.sum() / 2048) + 1


@pytest.mark.parametrize(
    ("job", "kind", "pattern"),
    [
        (reports.secret_findings, "hex", "[0-9a-f]{24,}"),
        (
            reports.personal_data_findings,
            "email",
            r"[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ),
    ],
)
def test_findings_have_correct_counts_spans_and_digests(
    spark, sample_dir, job, kind, pattern
):
    findings_pdf = _joined(job(spark, sample_dir), sample_dir, "documents")
    assert findings_pdf[f"n_{kind}"].sum() > 0
    for row in findings_pdf.to_dict("records"):
        expected_spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, row["text"], re.ASCII)
        ]
        assert row[f"n_{kind}"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
        if row["spans"] == ",".join(expected_spans):
            assert row["base_sha256"] == _sha256_hex(row["spans"])


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    spark, large_dir
):
    scores_pdf = _joined(
        reports.score_corpus_toxicity(spark, large_dir), large_dir, "labels"
    )
    buckets = [zlib.crc32(str(doc_id).encode()) % 5 for doc_id in scores_pdf.doc_id]
    assert scores_pdf.held_out.tolist() == [bucket == 0 for bucket in buckets]
    positive_rates = scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005
