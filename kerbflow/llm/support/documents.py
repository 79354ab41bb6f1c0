"""Handling of null and duplicate document ids.

Operators that compare documents identify them by ``doc_id``. They drop rows with a null id and,
for duplicate ids, keep the row whose text sorts first by code point, with nulls first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.support.arrays import find_run_offsets
from kerbflow.operators.lookup import lookup_join

_MAX_ROWS_PER_ID = 8


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``.

    Rows with the same id later land in one task, so hot ids are deduplicated here with map-side
    partial aggregation. Other ids skip that shuffle and may still have a few duplicate rows.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    hot_ids = (
        texts.groupBy("doc_id")
        .count()
        .filter(F.col("count") > _MAX_ROWS_PER_ID)
        .drop("count")
    )
    if not hot_ids.count():
        return texts
    hot_groups = lookup_join(texts, hot_ids, ["doc_id"], "left_semi").groupBy("doc_id")
    return lookup_join(texts, hot_ids, ["doc_id"], "left_anti").union(
        hot_groups.agg(F.min("text"))
    )


def deduplicate_texts_by_id(texts: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ids in a batch of ``select_valid_texts`` rows, and one text per id."""
    sorted_texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = sorted_texts["doc_id"].to_numpy()
    first_indices = find_run_offsets(ids)[:-1]
    return ids[first_indices], sorted_texts["text"].take(first_indices).combine_chunks()


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``. A subsequent join on ``doc_id`` reuses the shuffle."""
    row_number_column = "version" + "_" * max(map(len, documents.columns))
    window = Window.partitionBy("doc_id").orderBy("text")
    ranked = documents.filter(F.col("doc_id").isNotNull()).withColumn(
        row_number_column, F.row_number().over(window)
    )
    return ranked.filter(F.col(row_number_column) == 1).drop(row_number_column)


def ensure_unique_ids(documents: DataFrame) -> DataFrame:
    """Like ``deduplicate_by_id``, but count ids eagerly and only sort if there are duplicates."""
    valid_documents = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = valid_documents.groupBy("doc_id").count().filter(F.col("count") > 1)
    return deduplicate_by_id(documents) if duplicate_ids.count() else valid_documents
