"""Consumer that writes the totals feed to the long-term store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import utc_date
from kerbflow.operators.reports import REPORT_KEY, decode_reports, is_complete
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sinks.upsert import open_date_partitioned_upsert_table
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun

_ARRIVAL_SCHEMA = "broker_time timestamp, partition_no int, record_offset bigint"
_REPORT_SCHEMA = (
    "carpark_id bigint, report_time timestamp, report_date date, occupancy int"
)
_HISTORY_SCHEMA = f"{_REPORT_SCHEMA}, is_own boolean, {_ARRIVAL_SCHEMA}"
_UPSERT_ORDER = ("is_own", *ARRIVAL_ORDER)
_RAW_COLUMNS = ("record_key", "record_value")


class FeedHistory(ForeachBatchJob):
    """Upserts the latest complete report per car park and time into a date-partitioned table.

    A batch writes only its own reports, even when they correct much older ones. Records flagged
    ``is_own`` come from this car park's total feed and take precedence over all others. Records
    without a complete report are not upserted and go to ``quarantined`` with their raw bytes.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        self.history = open_date_partitioned_upsert_table(
            run.spark,
            f"{run.folder}/history",
            _HISTORY_SCHEMA,
            REPORT_KEY,
            _UPSERT_ORDER,
            "report_date",
        )
        self.quarantined = self.findings(
            "quarantined", f"{_ARRIVAL_SCHEMA}, record_key binary, record_value binary"
        )

    def decode(self, records: DataFrame) -> DataFrame:
        return decode_reports(records).select(
            *REPORT_KEY,
            utc_date("report_time").alias("report_date"),
            "occupancy",
            *_UPSERT_ORDER,
            *[F.when(~is_complete(), F.col(name)).alias(name) for name in _RAW_COLUMNS],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.write(batch_df.filter(is_complete()), batch_id)
        self.quarantined.write(batch_df.filter(~is_complete()), batch_id)

    def result(self) -> DataFrame:
        return self.history.read().select(
            *REPORT_KEY,
            "report_date",
            "occupancy",
            F.col("broker_time").alias("received_at"),
        )


def stream_external_records(run: StreamRun) -> DataFrame:
    """Return the stream of records published by other car parks."""
    return run.records("feed_records").withColumn("is_own", F.lit(False))


def feed_history_store(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Upsert car park totals, including later corrections, into the long-term table."""
    run = StreamRun(spark, data_dir, "feed_history_store", deployment)
    return FeedHistory(run).consume(stream_external_records(run))
