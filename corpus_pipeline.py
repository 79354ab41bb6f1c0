"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every
stage except the last returns only the five columns of the documents table and recomputes
``n_chars`` when it modifies the text. Empty input produces empty output, ``lang``, ``source`` and
``n_chars`` are nullable, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from kerbflow.llm.jaccard_join import find_jaccard_components
from kerbflow.llm.line_dedup import deduplicate_lines
from kerbflow.llm.packing import pack_pieces
from kerbflow.llm.reports import (
    TOXICITY_THRESHOLD,
    fit_corpus_toxicity_model,
    tokenize_documents,
)
from kerbflow.llm.secret_scan import scan_secrets
from kerbflow.llm.support.documents import deduplicate_by_id
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.llm.support.spans import redact_spans
from kerbflow.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Scores depend only on the text, so duplicate rows get the same result. Null is scored as empty.
    """
    score = fit_corpus_toxicity_model(spark, sf_dir).score(F.col("text"))
    return docs.select(*DOCUMENT_COLUMNS).filter(score < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents that become blank.

    Texts that were already null or blank are kept. Drops null ids and deduplicates by id.
    """
    is_changed = F.col("n_repeated_lines") + F.col("n_near_lines") > 0
    return (
        deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null texts and texts without words never match. Drops null ids and deduplicates by id.
    """
    canonical_df = find_jaccard_components(docs).filter(
        F.col("doc_id") == F.col("component_id")
    )
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS)).join(
        canonical_df, "doc_id", "left_semi"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders such as ``[HEX]``, preserving all rows and null texts."""
    is_changed = F.size("secrets") > 0
    return (
        scan_secrets(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("text", redact_spans(F.col("text"), F.col("secrets")))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the resulting pieces into 2,048-token sequences.

    A null or empty text produces a single piece containing only the end-of-text token.
    """
    return pack_pieces(tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark, "corpus_pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.step(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    with build_session("kerbflow-corpus") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
