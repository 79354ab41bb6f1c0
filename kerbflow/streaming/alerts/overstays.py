"""Alerts for wardens about cars that exceed the maximum stay."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import shift_timestamp
from kerbflow.operators.readings import valid_readings
from kerbflow.operators.runs import build_sensor_sequences
from kerbflow.operators.sequences import SLICE_COLUMN, KeyedSequences, running_latest
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import cached

MAX_STAY = timedelta(minutes=90)


class OverstayAlerts(ForeachBatchJob):
    """Emits one alert per stay, on the first reading at least ``max_stay`` after its start.

    Only a reading of 0 ends a stay; a gap in readings does not. The state holds each sensor's
    latest reading and the start time of the run containing it.
    """

    def __init__(self, run: StreamRun, max_stay: timedelta = MAX_STAY) -> None:
        super().__init__(run)
        self.longest_stay = max_stay
        self.alerts = self.findings(
            "alerts",
            "node_id string, started_at timestamp, alerted_at timestamp, gateway string",
        )
        self.state = self.snapshots(
            "state",
            "node_id string, occupied int, broker_time timestamp, carried_start timestamp",
        )

    def decode(self, records: DataFrame) -> DataFrame:
        return valid_readings(records).select(
            "node_id", "occupied", "gateway", *ARRIVAL_ORDER
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state.newest(before=batch_id)
        readings = build_sensor_sequences(batch, decode=None).preceded_by(state)
        with cached(readings.condense(self._telling_readings).rows) as candidates:
            alerts = candidates.filter("raises_alert").withColumnRenamed(
                "broker_time", "alerted_at"
            )
            latest = candidates.filter("is_last")
            self.alerts.write(alerts, batch_id)
            self.state.write(
                latest.withColumn("carried_start", latest.started_at), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _telling_readings(self, readings: KeyedSequences) -> DataFrame:
        """Return the readings that raise an alert or end their sequence, with ``started_at``.

        A run with an unresolved start also keeps its first reading. If it is a stay, its deadline
        may be earlier than computed, so its readings are kept up to the latest possible deadline.
        """
        annotated = (
            _reconcile_across_slices(readings)
            if readings.sliced
            else _with_run_starts(readings)
        )
        broker_time = F.col("broker_time")
        deadline = shift_timestamp("started_at", self.longest_stay)
        is_pending = (F.col("occupied") == 1) & (
            F.coalesce("previous_at", broker_time) < deadline
        )
        is_unresolved = F.col("in_doubt") & (F.col("previous_at").isNull() | is_pending)
        return annotated.withColumn(
            "raises_alert", is_pending & (broker_time >= deadline)
        ).filter(F.col("raises_alert") | F.col("is_last") | is_unresolved)


def _is_run_start() -> Column:
    return ~F.col("occupied").eqNullSafe(F.col("previous.occupied"))


def _with_run_starts(readings: KeyedSequences) -> DataFrame:
    """Add ``previous_at``, ``is_last`` and the run start time ``started_at`` to each reading.

    ``in_doubt`` flags the first run after a slice boundary, which may start in an earlier slice.
    """
    run_start = F.when(_is_run_start(), F.coalesce("carried_start", "broker_time"))
    is_change = F.col("occupied") != F.col("previous.occupied")
    annotated = readings.with_neighbours("occupied", "broker_time").with_running(
        {
            "started_at": running_latest(run_start),
            "start_seen": running_latest(F.when(is_change, True)),
        }
    )
    is_later_slice = (
        F.col(SLICE_COLUMN) > 0 if SLICE_COLUMN in readings.keys else F.lit(False)
    )
    derived_columns = {
        "previous_at": F.col("previous.broker_time"),
        "is_last": F.col("next").isNull(),
        "in_doubt": is_later_slice & F.col("start_seen").isNull(),
    }
    return annotated.rows.withColumns(derived_columns).drop(
        "previous", "next", "carried_start", "start_seen"
    )


def _reconcile_across_slices(readings: KeyedSequences) -> DataFrame:
    """Reconcile the per-slice results of ``_with_run_starts`` across each sensor's full sequence.

    Run starts are resolved across the slice boundary rows, then forward-filled within each slice.
    """
    is_boundary = F.col("previous_at").isNull() | F.col("is_last")
    known_start = F.when(
        ~F.col("in_doubt") | (is_boundary & _is_run_start()), F.col("started_at")
    )
    merged = (
        readings.meeting(is_boundary)
        .with_neighbours("occupied", "broker_time")
        .with_running({"started_at": running_latest(known_start)})
    )
    updated_columns = {
        "previous_at": F.coalesce("previous_at", "previous.broker_time"),
        "is_last": F.col("is_last") & F.col("next").isNull(),
        "in_doubt": F.lit(False),
    }
    reconciled = replace(
        readings,
        rows=merged.rows.withColumns(updated_columns).select(readings.rows.columns),
    )
    return (
        reconciled.per_slice()
        .with_running({"started_at": running_latest(F.col("started_at"))})
        .rows
    )


def overstay_alerts_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Emit one alert whenever a lane 1 slot has been continuously occupied for 90 minutes."""
    run = StreamRun(spark, data_dir, "overstay_alerts_stream", deployment)
    return OverstayAlerts(run).consume(run.records("lane1_records"))
