"""The current state of every slot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import shift_timestamp
from kerbflow.operators.ranking import get_latest_per_key
from kerbflow.operators.readings import CLOCK_TOLERANCE, is_valid, timed_readings
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sinks.upsert import UpsertTable
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_STATUS_SCHEMA = (
    "node_id string, occupied int, event_time timestamp, broker_time timestamp, gateway string, "
    "partition_no int, record_offset bigint"
)
_STATUS_ORDER = ("event_time", *ARRIVAL_ORDER)


class SlotStatusTable(ForeachBatchJob):
    """Upserts each sensor's latest valid reading by event time, regardless of arrival order.

    Readings timestamped too far ahead of broker time are dropped, so clock skew can't block updates.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        path = f"{run.folder}/status"
        self.status = UpsertTable(
            run.spark, path, _STATUS_SCHEMA, ["node_id"], _STATUS_ORDER
        )

    def decode(self, records: DataFrame) -> DataFrame:
        is_plausible = F.col("event_time") <= shift_timestamp(
            "broker_time", CLOCK_TOLERANCE
        )
        readings = timed_readings(records).filter(is_valid() & is_plausible)
        return readings.select("node_id", "occupied", "gateway", *_STATUS_ORDER)

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return get_latest_per_key(batch, ["node_id"], _STATUS_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.status.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.status.read().drop("partition_no", "record_offset")


def slot_status_upsert(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Maintain a table of each slot's current state from lane 1."""
    run = StreamRun(spark, data_dir, "slot_status_upsert", deployment)
    return SlotStatusTable(run).consume(run.records("lane1_records"))
