"""Event-time totals that tolerate gateway clock skew.

A watermark tracks the maximum event time. A single message timestamped years in the future
therefore makes a plain event-time feed permanently drop all subsequent messages as late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, MINUTE, shift_timestamp, floor_timestamp
from kerbflow.operators.readings import CLOCK_TOLERANCE, valid_readings
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_SUM_COLUMNS = ("reading_count", "restamped_count", "slot_occupancy")


class RestampedTotals(ForeachBatchJob):
    """Counts valid readings, and how many are occupied, per event-time minute.

    Event time falls back to broker time if it is missing, over a minute ahead of broker time or
    over ``max_delay`` behind it. Per-batch sums are accumulated in a table, so no reading is ever
    dropped as late.
    """

    def __init__(self, run: StreamRun, max_delay: timedelta = HOUR) -> None:
        super().__init__(run)
        self.longest_delay = max_delay
        schema = ", ".join(
            ["minute_start timestamp", *[f"{name} bigint" for name in _SUM_COLUMNS]]
        )
        self.totals = self.merging_log("totals", schema, _sum_by_minute)

    def decode(self, records: DataFrame) -> DataFrame:
        is_plausible = F.col("event_time").between(
            shift_timestamp("broker_time", -self.longest_delay),
            shift_timestamp("broker_time", CLOCK_TOLERANCE),
        )
        valid_event_time = F.when(is_plausible, F.col("event_time"))
        return valid_readings(records).select(
            floor_timestamp(F.coalesce(valid_event_time, "broker_time"), MINUTE).alias(
                "minute_start"
            ),
            F.lit(1).alias("reading_count"),
            valid_event_time.isNull().cast("int").alias("restamped_count"),
            F.col("occupied").alias("slot_occupancy"),
        )

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return _sum_by_minute(batch)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


def _sum_by_minute(rows: DataFrame) -> DataFrame:
    return rows.groupBy("minute_start").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def restamped_totals_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Maintain lane 1 totals per event-time minute, replacing implausible timestamps."""
    run = StreamRun(spark, data_dir, "restamped_totals_stream", deployment)
    return RestampedTotals(run).consume(run.records("lane1_records"))
