"""Archive every message from all lanes as a typed row, so downstream jobs can skip parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import utc_date
from kerbflow.operators.readings import decode_readings
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.sinks.outputs import AppendTable
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import new_run_dir, materialize_as_parquet

ARCHIVE_PARTITION_COLUMNS = ("lane", "arrival_date")
ARCHIVE_SCHEMA = (
    "lane int, partition_no int, record_offset bigint, broker_time timestamp, arrival_date date, "
    "gateway string, node_id string, occupied int, event_time timestamp"
)


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Decode records with a ``lane`` column, without filtering, deduplicating or correcting them."""
    return decode_readings(records).select(
        "lane",
        "partition_no",
        "record_offset",
        "broker_time",
        utc_date("broker_time").alias("arrival_date"),
        "gateway",
        "node_id",
        "occupied",
        "event_time",
    )


def readings_archive(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Decode the three lanes into one table, partitioned by lane and arrival date."""
    run = StreamRun(spark, data_dir, "readings_archive", deployment)
    archive_table = AppendTable(run.output_path, ARCHIVE_PARTITION_COLUMNS)
    return run.publish(lambda: to_archive_rows(run.lanes()), archive_table)


def compact_archive(archive_df: DataFrame, path: str) -> DataFrame:
    """Compact archive rows, such as a completed day, into a new table with fewer, sorted files.

    The stream writes one file per task and trigger. Each compacted file covers one range of
    sensors, so sensor lookups can skip other files using their statistics. The range partitioning
    also includes arrival order, which handles skew by spreading a hot sensor across files.
    """
    sort_columns = (*ARCHIVE_PARTITION_COLUMNS, "node_id", *ARRIVAL_ORDER)
    sorted_df = archive_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return materialize_as_parquet(sorted_df, path, ARCHIVE_PARTITION_COLUMNS)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the lanes, compact the archive, and summarize the result per lane and date."""
    compacted_df = compact_archive(
        readings_archive(spark, data_dir), new_run_dir(spark, "archive_compaction")
    )
    return compacted_df.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("node_id").alias("sensor_count"),
        F.min("broker_time").alias("first_at"),
        F.max("broker_time").alias("last_at"),
    )
