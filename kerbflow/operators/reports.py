"""Decode occupancy totals from external car parks into typed reports and hourly peaks.

Every record in the totals feed yields one *report*: ``carpark_id``, ``report_time`` and
``occupancy``. It is *complete* if all three are non-null and the occupancy is non-negative.
A report that arrives later supersedes an earlier one for the same car park and time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.fields import evaluate_once, parse_timestamp
from kerbflow.functions.times import HOUR, floor_timestamp
from kerbflow.operators.messages import with_parsed_message
from kerbflow.operators.ranking import get_latest_per_key
from kerbflow.schemas import ARRIVAL_ORDER, TOTAL_MESSAGE_SCHEMA

REPORT_KEY = ("carpark_id", "report_time")


def decode_reports(records: DataFrame) -> DataFrame:
    """Add the report columns. ``report_time`` is the event time, falling back to processing time."""
    message = F.col("message")
    timestamps = [
        parse_timestamp(message[name]) for name in ("event-time", "processing-time")
    ]
    return with_parsed_message(records, TOTAL_MESSAGE_SCHEMA).select(
        *records.columns,
        message["carparkID"].alias("carpark_id"),
        evaluate_once(F.coalesce(*timestamps)).alias("report_time"),
        message["slotOccupancy"].alias("occupancy"),
    )


def is_complete() -> Column:
    """Return whether a report has a non-null key and a non-negative occupancy. Never null."""
    has_key = F.col("carpark_id").isNotNull() & F.col("report_time").isNotNull()
    return has_key & (F.col("occupancy") >= 0).eqNullSafe(True)


def complete_reports(records: DataFrame) -> DataFrame:
    """Return the complete reports with their arrival order columns, including duplicates."""
    reports = decode_reports(records).filter(is_complete())
    return reports.select(*REPORT_KEY, "occupancy", *ARRIVAL_ORDER)


def compute_hourly_peaks(reports: DataFrame) -> DataFrame:
    """Return each car park's ``peak`` occupancy per ``hour_start``, ignoring superseded reports."""
    latest_reports = get_latest_per_key(reports, REPORT_KEY, ARRIVAL_ORDER)
    hour_start = floor_timestamp("report_time", HOUR).alias("hour_start")
    return latest_reports.groupBy("carpark_id", hour_start).agg(
        F.max("occupancy").alias("peak")
    )


def with_capacity(df: DataFrame, carparks: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``capacity`` from ``carparks``, dropping car parks without a positive capacity."""
    capacities = carparks.filter(F.col("capacity") > 0).select(
        "carpark_id", "capacity", *extra_cols
    )
    return df.join(capacities, "carpark_id")
