"""Views that transform a lane's broker records into each feed's keyed JSON records.

An output record has ``key``, ``value`` and ``total_time``, the timestamp of its total. Only the
first two are sent to brokers. The views support both batch and streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.formats import format_led_line, to_json_record
from kerbflow.operators.readings import timed_readings
from kerbflow.operators.totals import (
    DEFAULT_CARPARK_ID,
    DEFAULT_LATENESS,
    Clock,
    try_cast_int,
    compute_carpark_totals,
    get_readings_with_processing_time,
    compute_zone_totals,
)

# The address that the LED board listens on.
DEFAULT_BOARD_ID = "80:7d:3a:f3:91:c0"

# Minimum watermark delay, in processing time, before a minute's total is finalized.
FINAL_TOTAL_LATENESS = timedelta(seconds=5)

RECORD_SCHEMA = "key string, value string, total_time timestamp"
RECORD_KEY = ("key", "total_time")


@dataclass(frozen=True)
class FeedView:
    """Totals and their consumer-facing ``fields``. ``key`` names the field used as record key."""

    totals: DataFrame
    time_column: str
    key: str
    fields: Mapping[str, Column]

    def rows(self) -> DataFrame:
        """Return the fields as typed columns."""
        return self.totals.select(
            *[column.alias(name) for name, column in self.fields.items()]
        )

    def records(self) -> DataFrame:
        """Serialize the fields as keyed JSON records."""
        return self.totals.select(
            self.fields[self.key].cast("string").alias("key"),
            to_json_record(self.fields).alias("value"),
            F.col(self.time_column).alias("total_time"),
        )


def build_zone_view(
    records: DataFrame,
    zone_entries: DataFrame,
    clock: Clock = Clock.ARRIVAL,
    lateness: timedelta = DEFAULT_LATENESS,
    broadcast: bool | None = None,
) -> FeedView:
    """Build the view of zone totals per processing time, for the zone displays."""
    readings = get_readings_with_processing_time(records, clock)
    totals = compute_zone_totals(
        readings, zone_entries, "processing_time", lateness, broadcast
    )
    fields = {
        "processing-time": F.col("processing_time"),
        "zoneID": F.col("zone_id"),
        "zoneOccupancy": try_cast_int("zone_occupancy"),
    }
    return FeedView(totals, "processing_time", "zoneID", fields)


def board_view(
    records: DataFrame,
    board_id: str = DEFAULT_BOARD_ID,
    clock: Clock = Clock.ARRIVAL,
    lateness: timedelta = DEFAULT_LATENESS,
) -> FeedView:
    """Build the view of car park totals per processing time, formatted as LED board text."""
    totals = compute_carpark_totals(
        get_readings_with_processing_time(records, clock), "processing_time", lateness
    )
    fields = {
        "nodeID": F.lit(board_id),
        "text": format_led_line(F.col("slot_occupancy")),
    }
    return FeedView(totals, "processing_time", "nodeID", fields)


def minute_total_view(
    records: DataFrame,
    carpark_id: int = DEFAULT_CARPARK_ID,
    clock: Clock = Clock.ARRIVAL,
    lateness: timedelta = DEFAULT_LATENESS,
) -> FeedView:
    """Build the view of car park totals per processing time, for the long-term store."""
    readings = get_readings_with_processing_time(records, clock)
    watermark_delay = max(lateness, FINAL_TOTAL_LATENESS)
    totals = compute_carpark_totals(
        readings, "processing_time", watermark_delay, carpark_id
    )
    return _build_total_view(totals, "processing_time", "processing-time")


def instant_total_view(
    records: DataFrame,
    carpark_id: int = DEFAULT_CARPARK_ID,
    lateness: timedelta = DEFAULT_LATENESS,
) -> FeedView:
    """Build the view of car park totals per exact event time, for the long-term store."""
    totals = compute_carpark_totals(
        timed_readings(records), "event_time", lateness, carpark_id
    )
    return _build_total_view(totals, "event_time", "event-time")


def _build_total_view(totals: DataFrame, time_column: str, time_field: str) -> FeedView:
    fields = {
        "carparkID": F.col("carpark_id"),
        time_field: F.col(time_column),
        "slotOccupancy": try_cast_int("slot_occupancy"),
    }
    return FeedView(totals, time_column, "carparkID", fields)


def parse_published_total() -> Column:
    """Extract the occupancy total from the JSON ``value`` of any feed."""
    payload = F.from_json("value", "zoneOccupancy int, slotOccupancy int, text string")
    return F.coalesce(
        payload["zoneOccupancy"],
        payload["slotOccupancy"],
        payload["text"].try_cast("int"),
    )
