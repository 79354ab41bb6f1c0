"""End-to-end job for both tiers, from car park slot messages to aggregates in the long-term store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, floor_timestamp
from kerbflow.operators.reports import is_complete
from kerbflow.sinks.outputs import AppendTable
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.feeds.single import stream_total_records
from kerbflow.streaming.feeds.views import RECORD_SCHEMA
from kerbflow.streaming.runner import SMALL_STATE_SETTINGS, publish, supervise_queries
from kerbflow.streaming.tables.feed_history import FeedHistory, stream_external_records

_HOUR_KEY = ["carpark_id", "hour_start"]
_HOURLY_SCHEMA = "carpark_id bigint, hour_start timestamp, report_count bigint, peak int, mean_occupancy double"


class HourlyHistory(FeedHistory):
    """Maintains the report history and hourly aggregates per car park.

    Hours affected by a batch are recomputed from the history, reading only the affected dates.
    A correction therefore fully replaces the original report, and a peak can decrease.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        self.hourly = self.latest_rows("hourly", _HOURLY_SCHEMA, _HOUR_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        hour_start = floor_timestamp("report_time", HOUR)
        reports = batch.filter(is_complete()).withColumn("hour_start", hour_start)
        affected_days = reports.agg(F.collect_set(F.unix_date("report_date"))).first()[
            0
        ]
        hourly_stats = (
            self.history.read()
            .filter(F.unix_date("report_date").isin(affected_days))
            .groupBy("carpark_id", hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("report_count"),
                F.max("occupancy").alias("peak"),
                F.avg("occupancy").alias("mean_occupancy"),
            )
            .join(reports.select(_HOUR_KEY).distinct(), _HOUR_KEY, "left_semi")
        )
        self.hourly.write(hourly_stats, batch_id)

    def result(self) -> DataFrame:
        return self.hourly.read()


def read_published_totals(spark: SparkSession, totals: AppendTable) -> DataFrame:
    """Read the total feed's output as a stream. Timestamps are unique, so no ordering is needed."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .parquet(totals.path)
        .select(
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
            F.col("total_time").alias("broker_time"),
            F.lit(True).alias("is_own"),
        )
    )


def sensors_to_history(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Publish lane 1 totals and aggregate them hourly along with the external car park feeds.

    Each tier has its own checkpoint, and the second reads only what the first has published. In
    live mode they run concurrently. Otherwise the second starts once the first has caught up.
    """
    run = StreamRun(spark, data_dir, "sensors_to_history", deployment)
    site_run = run.part("site")
    store_job = HourlyHistory(run.part("store"))
    totals = AppendTable(site_run.output_path)

    def start_queries():
        yield publish(
            stream_total_records(site_run),
            totals,
            site_run.checkpoint,
            deployment.trigger,
            SMALL_STATE_SETTINGS,
        )
        site_totals = read_published_totals(spark, totals)
        yield store_job.start(
            stream_external_records(store_job.run).unionByName(
                site_totals, allowMissingColumns=True
            )
        )

    if deployment.trigger:
        supervise_queries(start_queries())
    else:
        for query in start_queries():
            supervise_queries([query])
    return store_job.result()
