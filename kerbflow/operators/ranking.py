"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    This uses an aggregation rather than a ranking window, so each task shuffles only one row
    per key, however often that key repeats.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("winner")
    )
    return latest.select(*key_cols, "winner.*").select(*df.columns)
