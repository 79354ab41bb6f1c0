"""Archive retention: roll up readings in expired date partitions into hourly summaries."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, floor_timestamp, utc_date
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.session import overridden
from kerbflow.sinks.batches import AGGREGATE_PUSHDOWN_SETTINGS
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.tables.archive import (
    ARCHIVE_PARTITION_COLUMNS,
    ARCHIVE_SCHEMA,
    to_archive_rows,
)

_log = logging.getLogger(__name__)

_GROUP_KEY = ("lane", "node_id", "hour_start")
_COUNT_COLUMNS = ("reading_count", "taken_count", "free_count")
_SUMMARY_SCHEMA = (
    "lane int, node_id string, hour_start timestamp, "
    "reading_count bigint, taken_count bigint, free_count bigint, "
    "last struct<broker_time: timestamp, partition_no: int, record_offset: bigint, occupied: int>"
)


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate counts and the ``last`` free or occupied reading per lane, sensor and arrival hour."""
    occupied = F.col("occupied")
    valid_reading = F.when(occupied.isin(0, 1), F.struct(*ARRIVAL_ORDER, "occupied"))
    return (
        readings.withColumn("hour_start", floor_timestamp("broker_time", HOUR))
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(occupied == 1).alias("taken_count"),
            F.count_if(occupied == 0).alias("free_count"),
            F.max(valid_reading).alias("last"),
        )
    )


class RetainedArchive(ForeachBatchJob):
    """Retains raw readings until their date is ``keep_days`` older than the latest date.

    Each batch writes its readings, writes and validates summaries of the newly expired ones, and
    only then commits the new ``cutoff``. Readers switch from raw readings to summaries at that
    commit, so a crash at any step causes neither data loss nor double counting.
    Late readings for an already expired date are summarised immediately.

    Expired partitions are deleted last, and only by the run that wrote them. Those left by an
    earlier run are logged and excluded from the results.
    """

    def __init__(self, run: StreamRun, keep_days: int = 1) -> None:
        super().__init__(run)
        self.keep = timedelta(days=keep_days)
        self.readings = self.log("readings", ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS)
        self.summaries = self.log("summaries", _SUMMARY_SCHEMA)
        self.cutoff = self.snapshots("cutoff", "noted_in bigint, expired_through date")

    def decode(self, records: DataFrame) -> DataFrame:
        return to_archive_rows(records)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.readings.write(batch, batch_id)
        _, previous_cutoff = self._noted(before=batch_id)
        batch_partitions = self.readings.partitions(batch_id)
        latest_date = max(map(_parse_partition_date, batch_partitions), default=None)
        cutoff = (
            max(previous_cutoff, latest_date - self.keep)
            if latest_date
            else previous_cutoff
        )
        batch_selector = "*" if cutoff > previous_cutoff else batch_id

        if not self.cutoff.committed(batch_id):
            expired = [
                path
                for path in batch_partitions
                if _parse_partition_date(path) <= previous_cutoff
            ]
            if cutoff > previous_cutoff:
                all_partitions = self.readings.partitions()
                expired += [
                    path
                    for path in all_partitions
                    if previous_cutoff < _parse_partition_date(path) <= cutoff
                ]
            self._replace_by_summaries(expired, batch_id, batch.sparkSession)
            cutoff_df = self.run.spark.range(
                batch_id, batch_id + 1, numPartitions=1
            ).toDF("noted_in")
            self.cutoff.write(
                cutoff_df.withColumn("expired_through", _date_literal(cutoff)), batch_id
            )

        def is_partition_expired(partition: str) -> bool:
            return _parse_partition_date(partition) <= cutoff

        if orphaned_partitions := self.readings.drop_partitions(
            is_partition_expired, batch_selector
        ):
            _log.warning(
                "Expired, but left by an earlier run: %s",
                ", ".join(orphaned_partitions),
            )

    def result(self) -> DataFrame:
        """Return hourly aggregates of all readings ever archived, with their storage form in ``kept_as``."""
        batch_id, cutoff = self._noted()
        summaries, _ = self.summaries.split_after(batch_id)
        committed, pending = self.readings.split_after(batch_id)
        retained = committed.filter(~_is_expired("arrival_date", cutoff)).union(pending)
        is_summary = _is_expired(utc_date("hour_start"), cutoff)
        return (
            summaries.union(hourly_summaries(retained))
            .withColumn("kept_as", F.when(is_summary, "summary").otherwise("readings"))
            .groupBy(*_GROUP_KEY, "kept_as")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.max("last")["occupied"].alias("last_occupied"),
            )
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch without caching it, since it is only read by a single write."""
        self.apply(self.summarise(batch, batch_id), batch_id)

    def _noted(self, before: int | None = None) -> tuple[int, date]:
        """Return the batch ID and inclusive date of the last committed cutoff."""
        return self.cutoff.newest(before).first() or (-1, date.min)

    def _replace_by_summaries(
        self, partitions: list[str], batch_id: int, session: SparkSession
    ) -> None:
        """Write summaries of ``partitions`` and raise if the row counts do not reconcile.

        ``session`` is private to the stream, so overriding its settings affects no other query.
        """
        if not partitions:
            return
        self.summaries.write(
            hourly_summaries(self.readings.rows_in(partitions)), batch_id
        )
        summaries = self.summaries.rows(batch_id)
        with overridden(session, AGGREGATE_PUSHDOWN_SETTINGS):
            count_mismatch = (
                self.readings.row_counts(partitions, session)
                .union(
                    summaries.select(
                        "lane", utc_date("hour_start"), -F.col("reading_count")
                    )
                )
                .groupBy(*ARCHIVE_PARTITION_COLUMNS)
                .agg(F.sum("count").alias("readings"))
                .filter(F.col("readings") != 0)
                .first()
            )
        if count_mismatch:
            raise RuntimeError(
                f"The summaries miss {count_mismatch}, so no reading was removed."
            )


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition.rpartition("=")[2])


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _is_expired(day: Column | str, cutoff: date) -> Column:
    return F.datediff(day, _date_literal(cutoff)) <= 0


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    keep_days: int = 1,
) -> DataFrame:
    """Archive the lanes, roll up expired dates, and return hourly aggregates per sensor."""
    run = StreamRun(spark, data_dir, "archive_retention", deployment)
    return RetainedArchive(run, keep_days).consume(run.lanes())
