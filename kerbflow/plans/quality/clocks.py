"""Detection of gateway clock skew and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    floor_timestamp,
)
from kerbflow.operators.hot_keys import estimate_sort_tasks
from kerbflow.operators.medians import compute_exact_medians
from kerbflow.operators.readings import timed_readings
from kerbflow.operators.sequences import SLICE_COLUMN, slice_hot_keys
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sources.tables import read_table
from kerbflow.workspace import checkpoint_dataframe

_COUNT_COLUMNS = ("reading_count", "ahead_count", "off_minute_count", "step_back_count")


def build_clock_profiles(records: DataFrame) -> DataFrame:
    """Compute each gateway's median event-to-arrival delay and counts of suspicious timestamps.

    An event time is suspicious if it is later than its arrival, not on a whole minute, or earlier
    than that of the gateway's previous reading. Records with a null gateway form one group.
    """
    delay_counts = checkpoint_dataframe(_count_by_delay(records))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    previous_slice_end = F.lag("last_stamp").over(
        Window.partitionBy("gateway").orderBy(SLICE_COLUMN)
    )
    out_of_order_at_boundary = F.zeroifnull(
        (F.col("first_stamp") < previous_slice_end).cast("int")
    )
    gateway_counts = (
        delay_counts.groupBy("gateway", SLICE_COLUMN)
        .agg(
            *sum_exprs,
            *[F.max(name).alias(name) for name in ("first_stamp", "last_stamp")]
        )
        .withColumn(
            "step_back_count", F.col("step_back_count") + out_of_order_at_boundary
        )
        .groupBy("gateway")
        .agg(*sum_exprs)
    )
    num_tasks = estimate_sort_tasks(records.sparkSession, delay_counts.count())
    medians = compute_exact_medians(
        delay_counts, "gateway", "delay", "reading_count", num_tasks
    )
    medians = medians.toDF("sender", "median")
    return gateway_counts.join(
        medians, F.col("gateway").eqNullSafe(F.col("sender"))
    ).select(
        "gateway",
        "reading_count",
        (F.col("median") / to_micros(SECOND)).alias("median_delay_seconds"),
        "ahead_count",
        "off_minute_count",
        "step_back_count",
    )


def _count_by_delay(records: DataFrame) -> DataFrame:
    """Count readings by gateway, slice and ``delay``, with each slice's first and last event time."""
    event_time = F.col("event_time")
    return (
        slice_hot_keys([records], timed_readings, "gateway", ARRIVAL_ORDER)
        .per_slice()
        .with_neighbours("event_time")
        .rows.groupBy(
            "gateway",
            SLICE_COLUMN,
            micros_between(event_time, "broker_time").alias("delay"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(event_time > F.col("broker_time")).alias("ahead_count"),
            F.count_if(event_time != floor_timestamp(event_time, MINUTE)).alias(
                "off_minute_count"
            ),
            F.count_if(event_time < F.col("previous.event_time")).alias(
                "step_back_count"
            ),
            F.max(F.when(F.col("previous").isNull(), event_time)).alias("first_stamp"),
            F.max(F.when(F.col("next").isNull(), event_time)).alias("last_stamp"),
        )
    )


def gateway_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clock of each lane 1 gateway. Totals per exact timestamp rely on these clocks."""
    return build_clock_profiles(read_table(spark, data_dir, "lane1_records"))
