"""Measure the late data dropped by the event-time streams and correct the affected totals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import to_window_index, utc_date
from kerbflow.operators.readings import timed_readings
from kerbflow.sinks.upsert import open_date_partitioned_upsert_table
from kerbflow.sources.tables import read_lanes
from kerbflow.workspace import checkpoint_dataframe, new_run_dir

FAST_LANE_TRIGGERS = {2: timedelta(seconds=12), 3: timedelta(seconds=6)}
LIVE_DELAY_MS = 10
CANDIDATE_DELAYS_MS = (LIVE_DELAY_MS, 5_000, 60_000, 300_000, 1_800_000)


def compute_batch_lags(
    records: DataFrame, trigger_intervals: Mapping[int, timedelta] = FAST_LANE_TRIGGERS
) -> DataFrame:
    """Aggregate readings by ``lane``, micro-batch and event time, and add ``lag_ms``.

    ``lag_ms`` is how far the event time trails the maximum event time of the lane's previous
    batches, which drives the watermark. It is null in the first batch.
    """
    batch_index = F.coalesce(
        *[
            F.when(F.col("lane") == lane, to_window_index("broker_time", interval))
            for lane, interval in trigger_intervals.items()
        ]
    )
    batch_totals = checkpoint_dataframe(
        timed_readings(records)
        .groupBy("lane", batch_index.alias("batch"), "event_time")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("occupied") == 1).alias("taken_count"),
            F.sum("occupied").alias("total"),
        )
    )
    preceding = (
        Window.partitionBy("lane")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_event_times = (
        batch_totals.groupBy("lane", "batch")
        .agg(F.max("event_time").alias("newest"))
        .select("lane", "batch", F.max("newest").over(preceding).alias("newest_before"))
    )
    lag_ms = F.unix_millis("newest_before") - F.unix_millis("event_time")
    return batch_totals.join(max_event_times, ["lane", "batch"]).withColumn(
        "lag_ms", lag_ms
    )


def _is_late(delay_ms: int | Column) -> Column:
    return (F.col("lag_ms") >= delay_ms).eqNullSafe(True)


def _sum_where(condition: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def count_late_readings_by_delay(
    records: DataFrame,
    trigger_intervals: Mapping[int, timedelta] = FAST_LANE_TRIGGERS,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count the readings each watermark delay would drop per lane. Empty lanes report zeros."""
    lanes = records.sparkSession.range(1).select(
        F.explode(F.lit(list(trigger_intervals))).alias("lane")
    )
    is_late = _is_late(F.col("delay_ms"))
    return (
        compute_batch_lags(records, trigger_intervals)
        .unionByName(
            lanes.withColumn("reading_count", F.lit(0)), allowMissingColumns=True
        )
        .withColumn("delay_ms", F.explode(F.lit(list(delays_ms))))
        .groupBy("lane", "delay_ms")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            _sum_where(is_late, "reading_count").alias("late_count"),
            _sum_where(is_late, "taken_count").alias("late_taken"),
            F.count_distinct(F.when(is_late, F.col("event_time"))).alias(
                "instants_hit"
            ),
        )
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss on lanes 2 and 3 across five candidate watermark delays."""
    return count_late_readings_by_delay(read_lanes(spark, data_dir, FAST_LANE_TRIGGERS))


class EventTimeTotalsTable:
    """An upsert table of one lane's totals, keyed by event time.

    On a key conflict, the row with the higher ``reading_count`` is kept. A correction therefore
    replaces the live total, and both writes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, delay_ms: int = LIVE_DELAY_MS
    ) -> None:
        schema = (
            "event_time timestamp, event_date date, reading_count bigint, late_count bigint, "
            "on_time_total bigint, total bigint"
        )
        self.table = open_date_partitioned_upsert_table(
            spark,
            path,
            schema,
            ["event_time"],
            order=["reading_count"],
            date_column="event_date",
        )
        self.is_late = _is_late(delay_ms)

    def store_on_time(self, batch_lags: DataFrame) -> None:
        """Write the totals the live stream published, given its lane's ``compute_batch_lags``."""
        self.table.write(self._totals(batch_lags.filter(~self.is_late)))

    def correct(self, batch_lags: DataFrame) -> None:
        """Upsert the full totals for event times with late readings. Other rows are unchanged."""
        self.table.write(self._totals(batch_lags).filter(F.col("late_count") > 0))

    def corrections(self) -> DataFrame:
        """Return the corrected rows, each labelled as an update to a live total or an insert."""
        was_published = F.col("reading_count") > F.col("late_count")
        return (
            self.table.read()
            .filter(F.col("late_count") > 0)
            .select(
                "event_time",
                "late_count",
                "on_time_total",
                F.col("total").alias("corrected_total"),
                F.when(was_published, "update").otherwise("insert").alias("action"),
            )
        )

    def _totals(self, batch_lags: DataFrame) -> DataFrame:
        return batch_lags.groupBy(
            "event_time", utc_date("event_time").alias("event_date")
        ).agg(
            F.sum("reading_count").alias("reading_count"),
            _sum_where(self.is_late, "reading_count").alias("late_count"),
            F.sum(F.when(~self.is_late, F.col("total"))).alias("on_time_total"),
            F.sum("total").alias("total"),
        )


def late_total_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live totals for lane 2, backfill late readings and return the corrections."""
    batch_lags = compute_batch_lags(read_lanes(spark, data_dir, [2]))
    totals_table = EventTimeTotalsTable(
        spark, new_run_dir(spark, "late_total_corrections")
    )
    totals_table.store_on_time(batch_lags)
    totals_table.correct(batch_lags)
    return totals_table.corrections()
