"""Sessionisation of gateway activity. Gaps between a gateway's sessions are its outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import to_micros, micros_between, to_window_index
from kerbflow.operators.readings import MAX_GATEWAY_GAP, decode_readings, is_valid
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_SESSIONS_SCHEMA = "gateway string, first_at timestamp, last_at timestamp, record_count bigint, valid_count bigint"


class GatewaySessions(ForeachBatchJob):
    """Builds sessions per gateway by broker time. Only a gap over ``longest_pause`` ends a session.

    Each batch writes partial sessions, which are merged when they fall within that gap. Records
    from a lagging partition can therefore extend an earlier session or merge two sessions.
    """

    def __init__(
        self, run: StreamRun, longest_pause: timedelta = MAX_GATEWAY_GAP
    ) -> None:
        super().__init__(run)
        self.longest_pause = longest_pause
        self.sessions = self.merging_log("sessions", _SESSIONS_SCHEMA, self._joined)

    def decode(self, records: DataFrame) -> DataFrame:
        return (
            decode_readings(records)
            .filter(F.col("gateway").isNotNull())
            .select(
                "gateway",
                F.col("broker_time").alias("first_at"),
                F.col("broker_time").alias("last_at"),
                F.lit(1).alias("record_count"),
                is_valid().cast("int").alias("valid_count"),
            )
        )

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate by gateway and time bucket. A bucket is too short to contain a session gap."""
        time_bucket = to_window_index("first_at", self.longest_pause).alias("span")
        return _merge_partial_sessions(batch.groupBy("gateway", time_bucket))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        gateway_window = Window.partitionBy("gateway").orderBy("first_at")
        previous_end = F.max("last_at").over(
            gateway_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = micros_between(previous_end, "first_at") > to_micros(
            self.longest_pause
        )
        sessionised = partial_sessions.withColumn(
            "follows_pause", is_new_session
        ).withColumn("session_no", F.count_if("follows_pause").over(gateway_window))
        return _merge_partial_sessions(
            sessionised.groupBy("gateway", "session_no")
        ).drop("session_no")


def _merge_partial_sessions(partial_sessions: GroupedData) -> DataFrame:
    return partial_sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("record_count").alias("record_count"),
        F.sum("valid_count").alias("valid_count"),
    )


def gateway_sessions_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Maintain a table of gateway sessions from lane 1, including open sessions."""
    run = StreamRun(spark, data_dir, "gateway_sessions_stream", deployment)
    return GatewaySessions(run).consume(run.records("lane1_records"))
