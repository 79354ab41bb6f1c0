"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

1. Rank identical lines by position. Each task emits only its first few occurrences of a line.
2. Self-join the distinct lines by edit distance, as described in ``near_lines``.
3. Join each document with the line numbers of its first occurrences and near-duplicates.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.near_lines import (
    POSITION_COLUMNS,
    NearDuplicateRule,
    find_near_duplicate_lines,
)
from kerbflow.llm.support.columns import bind_once
from kerbflow.llm.support.documents import ensure_unique_ids
from kerbflow.llm.support.scratch import ScratchDirectory
from kerbflow.session import overridden

_WHITESPACE = " \t\v\f\r"
_TAGS = ("first", "near", "chance")

# Lines are stored sorted by length, so small Parquet pages let length filters skip more data.
_LINE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.compression.codec.zstd.level": "1",
}


def deduplicate_lines(
    documents: DataFrame,
    edits: int = 3,
    chance_chars: int = 10,
    min_near_chars: int = 30,
    block_rows: int = 1024,
    chars_per_edit: int = 20,
) -> DataFrame:
    """Remove every line that has an exact or near duplicate earlier in the corpus.

    Lines are split on line feeds, ordered by ``doc_id`` and position, and compared by code point
    after trimming ASCII whitespace. An earlier line counts as a match even if it is also removed.
    Blank lines are preserved.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``. Null and empty texts are unchanged, and
            texts and lines are never truncated. Rows with a null id are dropped, and duplicate
            ids keep one row with the text that sorts first by code point.
        edits: Edit distance (insertions, deletions and substitutions) allowed even for short lines.
        chance_chars: Shorter lines, such as "Yes.", that occur exactly twice in the corpus are
            coincidental duplicates. They are kept unless the document retains no original line.
        min_near_chars: Minimum line length for near-duplicate matching. Shorter lines must match exactly.
        block_rows: Segment groups with more lines than this are split across multiple tasks.
        chars_per_edit: Lets long lines exceed ``edits`` by allowing one edit per this many
            characters of the shorter line, with no upper bound.

    Returns:
        One row per document (empty for empty input). ``text`` holds the remaining lines, and is
        empty if there are none. ``n_repeated_lines`` and ``n_near_lines`` count the removed lines
        and overwrite input columns with the same names. All other columns are preserved.
    """
    if not 0 <= edits < min_near_chars or chars_per_edit < 2:
        raise ValueError(
            "edits must be from 0 to below min_near_chars, and chars_per_edit over 1."
        )
    rule = NearDuplicateRule(edits, chars_per_edit, min_near_chars)
    spark = documents.sparkSession
    documents = ensure_unique_ids(documents)
    with ScratchDirectory(spark, "line_dedup") as scratch:
        with overridden(spark, _LINE_PARQUET_OPTIONS):
            lines = scratch.step(
                _get_earliest_occurrences(_explode_lines(documents), chance_chars)
            )
        first_occurrences = lines.filter(F.col("copy_no") == 1)
        near_duplicates = find_near_duplicate_lines(
            first_occurrences, rule, block_rows, scratch
        )
        chance_duplicates = _find_single_duplicates(
            lines.filter(F.col("length") < chance_chars)
        )
        line_numbers = scratch.result(
            _collect_line_numbers(first_occurrences, near_duplicates, chance_duplicates)
        )
    return _remove_duplicate_lines(documents, line_numbers)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per trimmed, non-blank line."""
    line = F.col("line")
    whitespace = F.lit(_WHITESPACE)

    # Spark scans the whole string to right-trim it, so only do that for the few lines that need it.
    has_trailing_whitespace = reduce(or_, map(line.endswith, _WHITESPACE))
    trimmed = F.when(has_trailing_whitespace, F.trim(line, whitespace)).otherwise(
        F.ltrim(line, whitespace)
    )
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        documents.select(F.col("doc_id").cast("long"), numbered_lines)
        .filter(~_is_blank(line))
        .select(*POSITION_COLUMNS, trimmed.alias("text"))
        .withColumn("length", F.length("text"))
    )


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) == ""


def _get_earliest_occurrences(lines: DataFrame, chance_chars: int) -> DataFrame:
    """Return each line's first occurrence (first three for short lines), ranked by ``copy_no``."""
    # A single numeric key resolves almost every sort comparison and orders the lines by length.
    sort_key = F.shiftleft(F.col("length").cast("long"), 32) + F.crc32(
        F.col("text").cast("binary")
    )
    window = Window.partitionBy("sort_key", "text").orderBy(*POSITION_COLUMNS)
    copy_no = F.col("copy_no")
    return (
        lines.withColumn("sort_key", sort_key)
        .withColumn("copy_no", F.row_number().over(window))
        .filter(copy_no <= 3)
        .filter((copy_no == 1) | (F.col("length") < chance_chars))
        .drop("sort_key")
    )


def _find_single_duplicates(occurrences: DataFrame) -> DataFrame:
    """Return the position of the second occurrence of each line that occurs exactly twice."""
    return (
        occurrences.groupBy("text")
        .agg(F.max(F.struct("copy_no", *POSITION_COLUMNS)).alias("last"))
        .select("last.*")
        .filter(F.col("copy_no") == 2)
    )


def _collect_line_numbers(*position_dfs: DataFrame) -> DataFrame:
    """Collect line numbers per ``doc_id`` into one array column per input, named by ``_TAGS``."""
    tagged_dfs = [
        df.select(*POSITION_COLUMNS, F.lit(i).alias("tag"))
        for i, df in enumerate(position_dfs)
    ]
    agg_exprs = [
        F.collect_list(F.when(F.col("tag") == i, F.col("line_no"))).alias(tag)
        for i, tag in enumerate(_TAGS)
    ]
    # Repartition first to skip map-side aggregation: a task rarely reads two lines of one document.
    return (
        reduce(DataFrame.union, tagged_dfs)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )


def _remove_duplicate_lines(documents: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Remove exact and near-duplicate lines from each document and add a count of each."""
    first_indices, near_indices, chance_indices = (
        F.coalesce(tag, F.array()) for tag in _TAGS
    )
    candidate_indices = F.when(
        F.size(first_indices) > F.size(near_indices),
        F.concat(first_indices, chance_indices),
    ).otherwise(first_indices)

    def clean_document(lines: Column) -> Column:
        def build_output_row(retained_indices: Column) -> Column:
            n_removed = F.coalesce(
                F.array_size(lines) - F.array_size(retained_indices), F.lit(0)
            )
            deduplicated_text = F.array_join(
                F.transform(retained_indices, lambda i: lines[i]), "\n"
            )
            return (
                F.col("row")
                .withField(
                    "text",
                    F.when(n_removed > 0, deduplicated_text).otherwise(
                        F.col("row.text")
                    ),
                )
                .withField(
                    "n_repeated_lines", (n_removed - F.size(near_indices)).cast("long")
                )
                .withField("n_near_lines", F.size(near_indices).cast("long"))
            )

        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        return bind_once(
            F.sort_array(
                F.concat(blank_indices, F.array_except(candidate_indices, near_indices))
            ),
            build_output_row,
        )

    cleaned_rows = (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(line_numbers.hint("shuffle_hash"), "doc_id", "left")
        .select(bind_once(F.split("row.text", "\n"), clean_document).alias("row"))
    )
    # The generator blocks predicate pushdown, which would otherwise clean each text a second time.
    return cleaned_rows.select(F.inline(F.array("row")))
