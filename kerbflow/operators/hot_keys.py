"""Detect hot keys, which have too many rows for one task, and salt them to reduce join skew.

Hot keys are estimated from a small sample of the input, like a range partitioner's bounds. The
sample only affects partitioning: no rows are dropped, and any sample gives the same results.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.lookup import lookup_join

ROWS_PER_SLICE_CONF = "spark.kerbflow.rowsPerSlice"
ROWS_PER_TASK_CONF = "spark.kerbflow.rowsPerTask"
SAMPLE_ROWS_PER_SLICE = 32
JOIN_SIDES = ("left", "right")
SALT_COLUMNS = tuple(f"{side}_salt" for side in JOIN_SIDES)

# Sorting and aggregating this many readings takes a few hundred megabytes per task.
_DEFAULT_ROWS_PER_TASK = 400_000
# Well below the rows per task, so slices that hash to the same partition don't overload it.
_DEFAULT_ROWS_PER_SLICE = 100_000
# An input of at most this many slices is small enough for one task.
_MIN_SLICES = 8
# The slice size grows to stay within this count, which bounds the sample and the hot key list.
_MAX_SLICES = 200_000


def sample_sources(
    sources: Sequence[DataFrame], total_rows: int | None = None
) -> list[DataFrame]:
    """Sample each source so that ``SAMPLE_ROWS_PER_SLICE`` rows represent one slice of a key.

    Return an empty list if the sources' ``total_rows`` is too small for any key to be hot.
    """
    if total_rows is None:
        total_rows = sum(source.count() for source in sources)
    target_slice_rows = int(
        sources[0].sparkSession.conf.get(
            ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE)
        )
    )
    slice_rows = max(
        target_slice_rows, total_rows // _MAX_SLICES, SAMPLE_ROWS_PER_SLICE
    )
    if total_rows <= _MIN_SLICES * slice_rows:
        return []
    return [
        source.sample(fraction=SAMPLE_ROWS_PER_SLICE / slice_rows, seed=1)
        for source in sources
    ]


def estimate_sort_tasks(spark: SparkSession, total_rows: int) -> int | None:
    """Estimate the task count for ``total_rows`` from ``rowsPerTask``, or None if one is enough."""
    num_tasks = ceil(
        total_rows
        / int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def find_hot_join_keys(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    per_slice: int = SAMPLE_ROWS_PER_SLICE,
) -> DataFrame:
    """Return the join keys whose ``left_slices`` or ``right_slices`` count exceeds one.

    ``left`` and ``right`` are samples of the join sides, with ``per_slice`` rows per slice.
    """
    tagged = [
        df.select(*join_keys, F.lit(side).alias("side"))
        for side, df in zip(JOIN_SIDES, (left, right), strict=True)
    ]
    agg_exprs = [
        F.ceil(F.count_if(F.col("side") == side) / per_slice).alias(f"{side}_slices")
        for side in JOIN_SIDES
    ]
    slice_counts = reduce(DataFrame.union, tagged).groupBy(*join_keys).agg(*agg_exprs)
    return slice_counts.filter("left_slices > 1 OR right_slices > 1")


def salt_join_side(
    df: DataFrame,
    side: str,
    hot_keys: DataFrame,
    join_keys: Sequence[str],
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Add ``SALT_COLUMNS`` to one ``side`` of a join, for use as additional join keys.

    Each hot-key row is hashed by ``row_id_cols`` to one slice of its own side and replicated for
    each slice of the other, so every matching pair joins exactly once. Other rows aren't replicated.
    """
    [other_side] = [name for name in JOIN_SIDES if name != side]
    own_slices, other_slices = (
        F.greatest(f"{name}_slices", F.lit(1)) for name in (side, other_side)
    )
    return lookup_join(df, hot_keys, join_keys, how="left").select(
        *df.columns,
        F.pmod(F.xxhash64(*row_id_cols), own_slices).alias(f"{side}_salt"),
        F.explode(F.sequence(F.lit(0), other_slices - 1)).alias(f"{other_side}_salt"),
    )
