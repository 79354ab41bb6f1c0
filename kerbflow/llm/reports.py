"""Report jobs, each of which applies one operator to a full table in a corpus directory.

Texts and token ids are reported as counts and digests, so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import byte_bpe, packing, pii_candidates, secret_scan
from kerbflow.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kerbflow.llm.embedding_dedup import find_embedding_components
from kerbflow.llm.hamming_search import find_nearest_codes, binarize_vector
from kerbflow.llm.html_extraction import fit_block_classifier
from kerbflow.llm.jaccard_join import find_jaccard_components
from kerbflow.llm.line_dedup import deduplicate_lines
from kerbflow.llm.pii import fit_pii_model
from kerbflow.llm.pii_examples import generate_annotated_examples
from kerbflow.llm.support.spans import format_spans
from kerbflow.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.5


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by sign-bit Hamming distance for each id divisible by 100."""
    codes = read_corpus_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), binarize_vector(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("id") % 100 == 0), codes)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity >= 0.8 on five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = fit_block_classifier(pages).main_text(F.col("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def summarize_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level token count and digests of its ids and decoded bytes."""
    vocabulary = byte_bpe.load_vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    round_trips = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.encode_and_decode(F.col("text"), vocabulary).alias("trip")
    )
    decimal_ids = F.array_join(F.col("trip.ids").cast("array<string>"), " ")
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of base-rule matches, plus all spans."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return _summarize_findings(
        secret_scan.scan_secrets(documents), F.col("secrets"), base_spans, kinds
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the word-level tokenizer into pieces of at most 2,048 token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.tokenize_into_pieces(documents, tokenizer_path, by_word=True)


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return deduplicate_lines(documents.select("doc_id", "text"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity >= 0.98."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of high-confidence spans, plus all spans."""
    model = fit_pii_model(generate_annotated_examples(spark))
    findings = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", model.find(F.col("text")).alias("found")
    )
    kinds = [generator.kind for generator in pii_candidates.HIGH_CONFIDENCE_GENERATORS]
    return _summarize_findings(
        findings, F.col("found"), F.filter("found", lambda span: span["certain"]), kinds
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, holding out 20% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it was held out from training."""
    score = fit_corpus_toxicity_model(spark, data_dir).score(F.col("text"))
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _summarize_findings(
    rows: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", base_spans.alias("base"), spans.alias("spans")).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
