"""Alerts for mapped sensors that stop reporting, since the totals count their slots as free."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    to_window_index,
)
from kerbflow.operators.readings import decode_readings
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

MAX_SILENCE = timedelta(minutes=5)

_LAST_HEARD_SCHEMA = "node_id string, last_heard timestamp"


class SilenceAlerts(ForeachBatchJob):
    """Reports each gap longer than ``max_silence`` once while it is open, and again when it ends.

    The current time is the latest broker time across all records, so detection needs no message
    from the silent sensor. The state holds each sensor's last-seen time and whether its current
    gap has been reported.
    """

    def __init__(
        self, run: StreamRun, members: DataFrame, max_silence: timedelta = MAX_SILENCE
    ) -> None:
        super().__init__(run)
        self.members = members
        self.longest_silence = max_silence
        self.reports = self.latest_rows(
            "reports",
            f"{_LAST_HEARD_SCHEMA}, heard_again timestamp",
            ["node_id", "last_heard"],
        )
        self.state = self.snapshots(
            "state", f"{_LAST_HEARD_SCHEMA}, is_reported boolean"
        )

    def decode(self, records: DataFrame) -> DataFrame:
        return decode_readings(records).select("node_id", "broker_time")

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate to one row per sensor and time window, each too short for a reportable gap."""
        return (
            batch.groupBy(
                "node_id",
                to_window_index("broker_time", self.longest_silence).alias("span"),
            )
            .agg(
                F.min("broker_time").alias("first_heard"),
                F.max("broker_time").alias("last_heard"),
            )
            .drop("span")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state.newest(before=batch_id)
        spans = batch.withColumn("is_reported", F.lit(False)).unionByName(
            state.withColumn("first_heard", state.last_heard)
        )
        sensor_window = Window.partitionBy("node_id").orderBy(
            "last_heard", "first_heard"
        )
        gap_end = F.coalesce("heard_again", _get_latest_broker_time(spans))
        exceeds_threshold = micros_between("last_heard", gap_end) > to_micros(
            self.longest_silence
        )
        mapped_sensors = self.members.select(
            "node_id", F.lit(True).alias("is_mapped")
        ).distinct()
        gaps = (
            spans.withColumn("heard_again", F.lead("first_heard").over(sensor_window))
            .join(mapped_sensors, "node_id", "left")
            .withColumn(
                "is_silence", exceeds_threshold & F.col("is_mapped").isNotNull()
            )
        )
        is_open = F.col("heard_again").isNull()
        should_report = F.col("is_silence") & ~(is_open & F.col("is_reported"))
        self.reports.write(gaps.filter(should_report), batch_id)
        new_state = gaps.filter(is_open).withColumn("is_reported", F.col("is_silence"))
        self.state.write(new_state, batch_id)

    def result(self) -> DataFrame:
        """Return each reported gap and its duration so far. ``heard_again`` is null while open."""
        gap_end = F.coalesce(
            "heard_again", _get_latest_broker_time(self.state.newest())
        )
        duration = seconds_between("last_heard", gap_end)
        return self.reports.read().withColumn("silent_seconds", duration)


def _get_latest_broker_time(df: DataFrame) -> Column:
    return F.timestamp_micros(
        F.lit(df.agg(F.max(F.unix_micros("last_heard"))).first()[0])
    )


def silent_sensor_alerts_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Report mapped lane 1 sensors that send no messages for more than five minutes."""
    run = StreamRun(spark, data_dir, "silent_sensor_alerts_stream", deployment)
    job = SilenceAlerts(run, run.zone_members())
    return job.consume(run.records("lane1_records"))
