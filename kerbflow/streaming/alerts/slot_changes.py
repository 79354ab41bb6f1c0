"""Detect arrivals and departures from status messages that repeat every minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.readings import valid_readings
from kerbflow.operators.runs import compute_sensor_runs, build_sensor_sequences
from kerbflow.operators.sequences import KeyedSequences, running_total
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import cached


class SlotChangeAlerts(ForeachBatchJob):
    """Reports each change in a slot's debounced occupancy.

    A value is confirmed when two consecutive readings agree, so a single outlier is ignored.
    The state holds each sensor's open run of equal readings, its debounced value (``settled``)
    and its change count.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        self.changes = self.findings(
            "changes",
            "node_id string, change_no bigint, kind string, changed_at timestamp, "
            "confirmed_at timestamp",
        )
        self.state = self.snapshots(
            "state",
            "node_id string, occupied int, first_at timestamp, second_at timestamp, "
            "last_at timestamp, reading_count bigint, settled int, change_no bigint",
        )

    def decode(self, records: DataFrame) -> DataFrame:
        return valid_readings(records).select("node_id", "occupied", *ARRIVAL_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state.newest(before=batch_id)
        runs = compute_sensor_runs(
            build_sensor_sequences(batch, decode=None), open_runs=state
        )
        with cached(runs.rows), cached(
            _number_debounced_runs(runs, state)
        ) as debounced_runs:
            changes = debounced_runs.filter(
                F.col("occupied") != F.col("previous.occupied")
            ).select(
                "node_id",
                "change_no",
                F.when(F.col("occupied") == 1, "arrival")
                .otherwise("departure")
                .alias("kind"),
                F.col("first_at").alias("changed_at"),
                F.col("second_at").alias("confirmed_at"),
            )
            debounced_state = debounced_runs.filter(F.col("next").isNull()).select(
                "node_id", F.col("occupied").alias("settled"), "change_no"
            )
            open_runs = runs.rows.filter(F.col("next_at").isNull())
            self.changes.write(changes, batch_id)
            self.state.write(
                open_runs.join(debounced_state, "node_id", "left"), batch_id
            )

    def result(self) -> DataFrame:
        return self.changes.read()


def _number_debounced_runs(runs: KeyedSequences, state: DataFrame) -> DataFrame:
    """Keep runs of two or more readings, prepend the prior debounced state, add ``change_no``."""
    previous_state = state.filter(F.col("settled").isNotNull()).select(
        "node_id",
        F.col("settled").alias("occupied"),
        F.col("change_no").alias("earlier_changes"),
    )
    is_change = (F.col("occupied") != F.col("previous.occupied")).cast("bigint")
    change_no = running_total(F.coalesce("earlier_changes", is_change, F.lit(0)))
    return (
        runs.transform(lambda df: df.filter(F.col("reading_count") >= 2))
        .preceded_by(previous_state)
        .with_neighbours("occupied")
        .with_running({"change_no": change_no})
        .rows
    )


def slot_change_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Report lane 1 arrivals and departures, ignoring changes that last only one reading."""
    run = StreamRun(spark, data_dir, "slot_change_stream", deployment)
    return SlotChangeAlerts(run).consume(run.records("lane1_records"))
