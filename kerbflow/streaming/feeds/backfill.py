"""Backfill totals that the total feed missed during downtime, using the stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.times import next_minute
from kerbflow.operators.totals import DEFAULT_CARPARK_ID, Clock
from kerbflow.sinks.outputs import AppendTable
from kerbflow.sources.tables import read_table
from kerbflow.sources.topics import StartPosition
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.feeds.deliveries import split_by_arrival, deliver
from kerbflow.streaming.feeds.single import carpark_total_feed
from kerbflow.streaming.feeds.views import RECORD_KEY, RECORD_SCHEMA, minute_total_view


def compute_backfill_records(
    records: DataFrame, published_df: DataFrame, carpark_id: int = DEFAULT_CARPARK_ID
) -> DataFrame:
    """Recompute totals from ``records`` and return those missing or wrong in ``published_df``.

    ``action`` is "insert" for a minute that was never published and "correct" for one published
    with a different total. The long-term store upserts later records, so both kinds can be sent
    to the feed's own topic. The latest minute is still open and is left for the feed to publish.
    """
    open_minute = records.agg(F.max(next_minute("broker_time"))).scalar()
    sent_df = published_df.select(*RECORD_KEY, F.col("value").alias("sent"))
    action = F.when(F.col("sent").isNull(), "insert").otherwise("correct")
    return (
        minute_total_view(records, carpark_id)
        .records()
        .join(sent_df, list(RECORD_KEY), "left")
        .filter(
            (F.col("total_time") < open_minute)
            & ~F.col("value").eqNullSafe(F.col("sent"))
        )
        .select("total_time", "key", "value", action.alias("action"))
    )


def total_feed_backfill(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Return the total feed's backfill records for the stored lane 1 data.

    ``deployment`` must describe a ``carpark_total_feed`` that used the arrival clock. If it has
    no folder, such a feed is simulated first, starting halfway through the lane.
    """
    records = read_table(spark, data_dir, "lane1_records")
    run = StreamRun(spark, data_dir, "carpark_total_feed", deployment)
    if not deployment.folder:
        _simulate_late_start(run, records)
    elif run.has_used_wall_clock():
        raise ValueError(
            "Totals by the wall clock can't be compared with minutes of arrival."
        )
    published_df = AppendTable(run.output_path).read(
        spark, StructType.fromDDL(RECORD_SCHEMA)
    )
    return compute_backfill_records(records, published_df)


def _simulate_late_start(run: StreamRun, records: DataFrame) -> None:
    lane_path = f"{run.folder}/lane"
    late_deployment = Deployment(
        run.folder,
        addresses={"lane1_records": lane_path},
        start=StartPosition.NEWEST,
        clock=Clock.ARRIVAL,
    )
    for delivery_df in split_by_arrival(records, 2).parts:
        deliver(delivery_df, lane_path)
        carpark_total_feed(run.spark, run.data_dir, late_deployment)
