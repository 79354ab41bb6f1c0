"""Current number of free slots per zone, for guidance signs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import shift_timestamp
from kerbflow.operators.readings import READING_TTL
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.tables.slot_status import SlotStatusTable


def compute_zone_vacancies(
    status: DataFrame, members: DataFrame, ttl: timedelta = READING_TTL
) -> DataFrame:
    """Count free, occupied and unknown slots per zone as of the latest broker time in ``status``.

    A slot is unknown if its status is missing or arrived more than ``ttl`` before ``as_of``.
    """
    as_of = status.agg(F.max("broker_time")).scalar()
    is_fresh = F.col("broker_time") >= shift_timestamp("as_of", -ttl)
    state = F.when(is_fresh, F.col("occupied"))
    return (
        members.withColumn("as_of", as_of)
        .filter(F.col("as_of").isNotNull())
        .join(status, "node_id", "left")
        .groupBy("zone_id", "as_of")
        .agg(
            F.count_if(state == 0).alias("free_slots"),
            F.count_if(state == 1).alias("taken_slots"),
            F.count_if(state.isNull()).alias("unknown_slots"),
        )
    )


class ZoneVacancies(SlotStatusTable):
    """Maintains the status of every slot and aggregates it by zone after each batch.

    The zone display sums a minute of messages, so duplicates understate vacancies and dead sensors
    overstate them. This job counts slots instead, and never reports an unknown slot as free.
    """

    def __init__(self, run: StreamRun, members: DataFrame) -> None:
        super().__init__(run)
        self.members = members
        self.counts = self.snapshots(
            "counts",
            "zone_id int, as_of timestamp, free_slots bigint, taken_slots bigint, "
            "unknown_slots bigint",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        self.counts.write(
            compute_zone_vacancies(self.status.read(), self.members), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.newest()


def zone_vacancies_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Maintain a table of free, occupied and unknown slot counts per zone from lane 1."""
    run = StreamRun(spark, data_dir, "zone_vacancies_stream", deployment)
    return ZoneVacancies(run, run.zone_members()).consume(run.records("lane1_records"))
