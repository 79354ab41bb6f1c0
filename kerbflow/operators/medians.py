"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import floor_div

_BUCKET_WIDTH = 1_000_000


def compute_exact_medians(
    df: DataFrame,
    key_col: str,
    value_col: str,
    weight_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the ``median`` of integer ``value_col`` per key, with frequencies in ``weight_col``.

    Spark's built-in median collects all of a group's values in one task. Here values are first
    counted per bucket, and only the distinct values in the one or two buckets containing the
    median are sorted, across ``num_partitions`` partitions if given. ``df`` is scanned twice.
    Null keys form their own group.
    """

    def maybe_repartition(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *partition_cols)
            if num_partitions
            else input_df
        )

    bucketed = df.select(
        F.struct(key_col).alias("group"),
        floor_div(F.col(value_col), _BUCKET_WIDTH).alias("band"),
        F.col(value_col).alias("value"),
        F.col(weight_col).alias("weight"),
    )
    total_weight = F.sum("weight").over(Window.partitionBy("group"))
    bucket_weights = (
        bucketed.groupBy("group", "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"total": total_weight, "before": F.lit(0)})
    )
    candidates = (
        bucketed.join(
            _filter_median_rows(bucket_weights, ["group"], "band").drop("weight"),
            ["group", "band"],
        )
        .transform(maybe_repartition, "group", "value")
        .groupBy("group", "band", "total", "before", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    middle_values = _filter_median_rows(
        maybe_repartition(candidates, "group", "band"), ["group", "band"], "value"
    )
    medians = middle_values.groupBy("group").agg(F.avg("value").alias("median"))
    return medians.select("group.*", "median")


def _filter_median_rows(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Keep the rows spanning a median rank of ``total``, adding preceding weights to ``before``."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    preceding_weight = F.col("before")
    weight = F.col("weight")
    total_weight = F.col("total")
    return df.withColumn(
        "before", preceding_weight + cumulative_weight - weight
    ).filter(
        total_weight.between(2 * preceding_weight, 2 * (preceding_weight + weight))
    )
