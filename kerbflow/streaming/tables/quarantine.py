"""Slot message validation. The feeds silently drop invalid messages; this job reports them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.fields import is_json_object
from kerbflow.operators.readings import decode_readings
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_PROVENANCE_SCHEMA = "lane int, partition_no int, record_offset bigint, broker_time timestamp, gateway string"


def validate_readings(records: DataFrame) -> DataFrame:
    """Decode readings and add ``value_bytes`` and ``reason`` (the first failed check, or null)."""
    # Only the few payloads without a node_id are parsed a second time.
    is_object = is_json_object(F.col("record_value"))
    reason = (
        F.when(F.col("value_bytes") == 0, "empty")
        .when(
            F.col("node_id").isNull(),
            F.when(is_object, "no_node").otherwise("not_object"),
        )
        .when(F.col("occupied").isNull(), "no_occupied")
        .when(~F.col("occupied").isin(0, 1), "fault_code")
        .when(F.col("event_time").isNull(), "no_time")
    )
    return (
        decode_readings(records)
        .withColumn("value_bytes", F.zeroifnull(F.octet_length("record_value")))
        .withColumn("reason", reason)
    )


class MessageQuarantine(ForeachBatchJob):
    """Routes each record, tagged with its ``lane``, to one of two tables.

    Valid readings go to ``accepted``. The rest go to ``quarantined`` with the failure reason and
    the raw payload, so they can be reprocessed once the cause is known.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        self.accepted = self.log(
            "accepted",
            f"{_PROVENANCE_SCHEMA}, node_id string, occupied int, event_time timestamp",
        )
        self.quarantined = self.findings(
            "quarantined",
            f"{_PROVENANCE_SCHEMA}, reason string, value_bytes int, record_value binary",
        )

    def decode(self, records: DataFrame) -> DataFrame:
        columns = dict.fromkeys(
            [*self.accepted.schema.names, *self.quarantined.schema.names]
        )
        return (
            validate_readings(records)
            .withColumn(
                "record_value",
                F.when(F.col("reason").isNotNull(), F.col("record_value")),
            )
            .select(*columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.accepted.write(batch.filter(F.col("reason").isNull()), batch_id)
        self.quarantined.write(batch.filter(F.col("reason").isNotNull()), batch_id)

    def result(self) -> DataFrame:
        return self.quarantined.read().drop("broker_time", "record_value")


def message_quarantine(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Validate all three lanes and return the quarantined records with their failure reasons."""
    run = StreamRun(spark, data_dir, "message_quarantine", deployment)
    return MessageQuarantine(run).consume(run.lanes())
