"""Decode slot messages into typed readings.

Every record in a lane yields exactly one *reading*: ``node_id`` (the sensor ID), ``occupied``
(1 occupied, 0 free, anything else a fault code) and ``event_time`` (the gateway's timestamp).
Unparseable fields are null. A reading is *valid* if it has a sensor ID and ``occupied`` is 0 or 1.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.fields import (
    evaluate_once,
    parse_timestamp,
    parse_integer,
    decode_utf8,
)
from kerbflow.functions.times import MINUTE, to_window_index
from kerbflow.operators.messages import with_parsed_message
from kerbflow.schemas import ARRIVAL_ORDER, SLOT_MESSAGE_SCHEMA

# Allowed clock skew: how far an event time may be ahead of its arrival time.
CLOCK_TOLERANCE = timedelta(minutes=1)

# How long a reading stays current if no newer one arrives.
READING_TTL = timedelta(minutes=5)

# Gateways publish every minute, so a gap longer than this is an outage.
MAX_GATEWAY_GAP = timedelta(seconds=90)


def decode_readings(records: DataFrame) -> DataFrame:
    """Add the reading columns and the source ``gateway`` to each record.

    Rows from the readings archive are already decoded and are returned unchanged, so any function
    that accepts lane records also accepts the archive and skips parsing.
    """
    if "node_id" in records.columns:
        return records
    return with_parsed_message(records, SLOT_MESSAGE_SCHEMA).select(
        *records.columns,
        decode_utf8(F.col("record_key")).alias("gateway"),
        F.col("message.nodeID").alias("node_id"),
        evaluate_once(parse_integer(F.col("message.payload.occupied"))).alias(
            "occupied"
        ),
        evaluate_once(parse_timestamp(F.col("message.timestamp"))).alias("event_time"),
    )


def is_valid() -> Column:
    """Return whether a reading has a sensor ID and ``occupied`` is 0 or 1. Never null."""
    occupied = F.col("occupied")
    return F.col("node_id").isNotNull() & occupied.isin(0, 1).eqNullSafe(True)


def get_readings_with_sensor_id(records: DataFrame) -> DataFrame:
    """Return the readings with a non-null sensor ID, valid or not."""
    return decode_readings(records).filter(F.col("node_id").isNotNull())


def valid_readings(records: DataFrame) -> DataFrame:
    """Decode the records and return the valid readings."""
    return decode_readings(records).filter(is_valid())


def timed_readings(records: DataFrame) -> DataFrame:
    """Return the readings with a non-null event time, valid or not."""
    return decode_readings(records).filter(F.col("event_time").isNotNull())


def get_last_occupancy_per_minute(records: DataFrame) -> DataFrame:
    """Return each sensor's last valid ``occupied`` per ``minute_no`` (epoch minute of arrival)."""
    return (
        valid_readings(records)
        .groupBy(to_window_index("broker_time", MINUTE).alias("minute_no"), "node_id")
        .agg(F.max_by("occupied", F.struct(*ARRIVAL_ORDER)).alias("occupied"))
    )
