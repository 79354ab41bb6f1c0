"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features use a lexicon of words and stems learned from the labels, so it covers the corpus's
own languages and slang. Training features are always computed with an out-of-fold lexicon to
prevent target leakage: otherwise the trees would rely on terms that only memorize a training text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.support import arrays, training
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.llm.toxicity_features import Lexicon, TokenizedBatch

_NUM_FOLDS = 8
# Term counts per fold, for clean and then toxic documents. A word counts once per document, and a
# stem counts once for each distinct word in the document with that stem.
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for kind in ("clean", "toxic") for fold in range(_NUM_FOLDS)
]

# A term must occur in toxic documents in at least this many folds, and so in multiple documents.
_MIN_FOLDS = 2
_MIN_TOXIC_RATIO = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a learned lexicon, boosted trees and their calibration."""

    lexicon: Lexicon
    trees: training.BoostedTrees
    calibration: training.IsotonicCalibration

    def score(self, text: Column) -> Column:
        """Return the calibrated probability, from 0 to 1, that a text is toxic.

        Null text is scored as an empty string, and long texts are never truncated. The score
        depends only on the text, so duplicate rows get the same score, and no other column is read
        or modified.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in arrays.iter_text_batches(texts):
                    margins = self.trees.margins(
                        TokenizedBatch(texts[row_slice]).features(self.lexicon)
                    )
                    yield pa.array(self.calibration.probabilities(margins))

        return toxicity(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``; other columns are ignored. Texts are
            deduplicated, and treated as toxic if any duplicate is toxic.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls or other values
            are ignored. Labels are deduplicated by ID, with toxic taking precedence. If there are
            no toxic documents (e.g. the table is empty), the model scores every text 0.
        max_rows: Maximum number of labels to sample for training.
        max_terms: Maximum lexicon size. The terms with the strongest evidence are kept.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").try_cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        training.sample_training_rows(valid_labels, "doc_id", max_rows)
    )
    labelled = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("hash", F.xxhash64("text"))
    )
    with ScratchDirectory(documents.sparkSession, "toxicity") as scratch:
        sample = scratch.step(labelled)
        totals = np.array(sample.select(*_build_fold_count_exprs()).first()).reshape(
            2, _NUM_FOLDS
        )
        terms, counts = _select_candidate_terms(sample, max_terms)
        out_of_fold_lexicons = [
            _build_lexicon(
                terms,
                np.delete(counts, fold, axis=-1),
                np.delete(totals, fold, axis=-1),
            )
            for fold in range(_NUM_FOLDS)
        ]
        features, targets = _collect_training_data(
            sample, out_of_fold_lexicons, max_rows
        )

    calibration = training.fit_calibration(
        training.compute_out_of_fold_margins(features, targets), targets
    )
    trees = training.fit_boosted_trees(features, targets)
    return ToxicityModel(_build_lexicon(terms, counts, totals), trees, calibration)


def _build_fold_count_exprs() -> list[Column]:
    column_index = F.col("toxic") * _NUM_FOLDS + F.pmod("hash", F.lit(_NUM_FOLDS))
    return [F.count_if(column_index == i) for i in range(len(_COUNT_COLUMNS))]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the terms in each batch with their partial counts in ``_COUNT_COLUMNS``."""
    for batch in batches:
        for row_slice in arrays.iter_text_batches(batch["text"]):
            rows = batch[row_slice]
            tokenized = TokenizedBatch(rows["text"])
            column_indices = (
                rows["toxic"].to_numpy() * _NUM_FOLDS
                + rows["hash"].to_numpy() % _NUM_FOLDS
            )
            word_ids = (
                tokenized.plain.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            _, first_positions = np.unique(
                word_ids[tokenized.codes] * len(rows) + tokenized.owners,
                return_index=True,
            )
            for terms in tokenized.terms():
                encoded = terms.dictionary_encode(null_encoding="encode")
                term_ids = encoded.indices.to_numpy()[tokenized.codes[first_positions]]
                counts = np.zeros(
                    (len(_COUNT_COLUMNS), len(encoded.dictionary)), np.int32
                )
                np.add.at(
                    counts,
                    (column_indices[tokenized.owners[first_positions]], term_ids),
                    1,
                )
                term_counts = pa.record_batch(
                    [encoded.dictionary, *counts], ["term", *_COUNT_COLUMNS]
                )
                yield term_counts.filter(pc.is_valid(encoded.dictionary))


def _select_candidate_terms(
    sample: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return candidate lexicon terms and their counts by label and fold."""
    schema = ", ".join(["term string", *[f"{name} int" for name in _COUNT_COLUMNS]])
    clean, toxic = (
        sum(map(F.col, names))
        for names in (_COUNT_COLUMNS[:_NUM_FOLDS], _COUNT_COLUMNS[_NUM_FOLDS:])
    )
    min_clean = clean - F.greatest(*_COUNT_COLUMNS[:_NUM_FOLDS])
    num_toxic_folds = sum(
        (F.col(name) > 0).cast("int") for name in _COUNT_COLUMNS[_NUM_FOLDS:]
    )
    table = (
        sample.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .filter(
            (num_toxic_folds >= _MIN_FOLDS)
            & (toxic >= _MIN_TOXIC_RATIO * (toxic + min_clean))
        )
        .orderBy((toxic - clean).desc(), "term")
        .limit(limit)
        .toArrow()
    )
    counts = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    return table["term"].combine_chunks().cast(pa.string()), counts.reshape(
        -1, 2, _NUM_FOLDS
    )


def _build_lexicon(terms: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Build a lexicon of terms that occur mostly in toxic documents, significantly above chance.

    A term's evidence is the log-likelihood ratio of its toxic rate against the overall base rate.
    """
    label_counts = counts.sum(axis=-1)
    term_rates = label_counts / np.maximum(label_counts.sum(axis=1, keepdims=True), 1)
    base_rates = (totals.sum(axis=-1) + 0.5) / (totals.sum() + 1)
    evidence = (label_counts * np.log(np.maximum(term_rates, 1e-12) / base_rates)).sum(
        axis=1
    )
    toxic_rates = term_rates[:, 1]
    is_selected = (np.count_nonzero(counts[:, 1], axis=1) >= _MIN_FOLDS) & (
        evidence >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    is_selected &= toxic_rates >= max(_MIN_TOXIC_RATIO, base_rates[1])
    return Lexicon(
        terms.filter(is_selected), toxic_rates[is_selected], evidence[is_selected]
    )


def _collect_training_data(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicon], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's features and labels in an order independent of partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                fold_batch = batch.filter(batch["hash"].to_numpy() % _NUM_FOLDS == fold)
                for row_slice in arrays.iter_text_batches(fold_batch["text"]):
                    features = TokenizedBatch(fold_batch["text"][row_slice]).features(
                        lexicon
                    )
                    vectors = arrays.to_list_array(
                        np.arange(len(features) + 1) * features.shape[1],
                        features.ravel(),
                    )
                    yield fold_batch[row_slice].select(["hash", "toxic"]).append_column(
                        "features", vectors
                    )

    featurized = sample.mapInArrow(
        extract_features, "hash long, toxic int, features array<double>"
    )
    table = featurized.orderBy("hash").limit(limit).toArrow()
    num_features = (
        TokenizedBatch(pa.array([""])).features(out_of_fold_lexicons[0]).shape[1]
    )
    return (
        arrays.unpack_list_array(table["features"])[1].reshape(-1, num_features),
        table["toxic"].to_numpy(),
    )
