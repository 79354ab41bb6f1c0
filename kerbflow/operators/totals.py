"""Occupancy totals per zone and per car park, shared by batch and streaming jobs.

Totals sum *messages*, not slots: duplicates are counted again, fault codes add their numeric value
and slots with no message count as free. A total is null if no occupancy flag could be parsed.
"""

from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import to_interval_string, next_minute
from kerbflow.operators.lookup import lookup_join_preaggregated
from kerbflow.operators.readings import decode_readings

DEFAULT_CARPARK_ID = 1
DEFAULT_LATENESS = timedelta(milliseconds=10)

WATERMARK_COLUMN = "watermark_time"


class Clock(StrEnum):
    """The source of a reading's processing time."""

    ARRIVAL = "arrival"
    """The next whole minute after the broker timestamp, so that replays give the same totals.

    Records must arrive in broker timestamp order. Out-of-order records are dropped as late.
    """

    WALL = "wall"
    """The batch's wall-clock time. Each batch has its own totals, and no record is late."""

    def processing_time(self) -> Column:
        """Return the processing time expression for this clock."""
        return (
            next_minute("broker_time")
            if self == Clock.ARRIVAL
            else F.current_timestamp()
        )

    def check_cap(self, batch_cap: int | None) -> None:
        """Raise if a batch cap would make this clock drop records from lagging partitions."""
        if batch_cap and self == Clock.ARRIVAL:
            raise ValueError(
                "A batch cap lets partitions lag, so it needs the wall clock."
            )


def get_readings_with_processing_time(
    records: DataFrame, clock: Clock = Clock.ARRIVAL
) -> DataFrame:
    """Decode all readings, including malformed ones, and add ``processing_time``."""
    return decode_readings(records).withColumn(
        "processing_time", clock.processing_time()
    )


def apply_watermark(df: DataFrame, time_column: str, lateness: timedelta) -> DataFrame:
    """Copy a non-null time column to ``watermark_time`` and set the watermark on the copy.

    A new stream's watermark starts at the Unix epoch, which is also the time a gateway reports
    after a clock reset. The copy is clamped to just after the epoch so that the first batch
    doesn't drop these readings as late.
    """
    clamped_time = F.greatest(F.col(time_column), F.timestamp_millis(F.lit(1)))
    with_watermark_time = df.withColumn(WATERMARK_COLUMN, clamped_time)
    return with_watermark_time.withWatermark(
        WATERMARK_COLUMN, to_interval_string(lateness)
    )


def compute_carpark_totals(
    readings: DataFrame,
    time_column: str,
    lateness: timedelta = DEFAULT_LATENESS,
    carpark_id: int = DEFAULT_CARPARK_ID,
) -> DataFrame:
    """Return ``carpark_id``, the time and ``slot_occupancy`` per distinct ``time_column`` value."""
    return (
        apply_watermark(readings, time_column, lateness)
        .groupBy(WATERMARK_COLUMN, time_column)
        .agg(F.sum("occupied").alias("slot_occupancy"))
        .select(F.lit(carpark_id).alias("carpark_id"), time_column, "slot_occupancy")
    )


def entry_weights(entries: DataFrame) -> DataFrame:
    """Return the distinct zone map entries with their occurrence count as ``copies``."""
    return entries.groupBy("node_id", "zone_id").agg(F.count("*").alias("copies"))


def compute_partial_zone_totals(
    readings: DataFrame,
    entries: DataFrame,
    time_column: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join readings to the zone map and return partial sums of ``pair_count`` and ``occupied``.

    Unmapped sensors are dropped. Duplicate entries all count, but as a weight rather than as
    extra rows, so they can't cause join fan-out.
    """
    counts = readings.filter(F.col("node_id").isNotNull()).select(
        "node_id",
        time_column,
        F.lit(1).cast("bigint").alias("pair_count"),
        F.col("occupied").cast("bigint"),
    )
    sum_columns = ("pair_count", "occupied")
    weighted_columns = [
        (F.col(name) * F.col("copies")).alias(name) for name in sum_columns
    ]
    joined = lookup_join_preaggregated(
        counts, entry_weights(entries), "node_id", sum_columns, broadcast=broadcast
    )
    return joined.select(time_column, "zone_id", *weighted_columns)


def compute_zone_totals(
    readings: DataFrame,
    entries: DataFrame,
    time_column: str,
    lateness: timedelta = DEFAULT_LATENESS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Compute ``pair_count`` and ``zone_occupancy`` per zone and distinct ``time_column`` value.

    Entries with a null zone form one group. Only mapped sensors advance the watermark.
    Callers that already know the zone map's size can set ``broadcast`` explicitly.
    """
    return (
        apply_watermark(
            compute_partial_zone_totals(readings, entries, time_column, broadcast),
            time_column,
            lateness,
        )
        .groupBy(WATERMARK_COLUMN, time_column, "zone_id")
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.sum("occupied").alias("zone_occupancy"),
        )
        .drop(WATERMARK_COLUMN)
    )


def try_cast_int(column: str) -> Column:
    """Cast a total to a 32-bit integer, returning null if summed fault codes overflow it."""
    return F.col(column).try_cast("int").alias(column)
