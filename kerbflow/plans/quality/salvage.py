"""Recover readings from quarantined messages that are malformed but unambiguous."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.fields import (
    parse_timestamp,
    parse_integer,
    parse_json_variant,
    get_object_fields,
)
from kerbflow.operators.readings import is_valid
from kerbflow.sources.tables import read_lanes
from kerbflow.streaming.tables.quarantine import validate_readings

_PROVENANCE_COLUMNS = ("lane", "partition_no", "record_offset", "reason")
# Ten-digit epoch seconds cover the years 2001 to 2286.
_EPOCH_SECONDS_PATTERN = r"^[1-9]\d{9}\z"


def recover_quarantined_readings(quarantined: DataFrame) -> DataFrame:
    """Reparse quarantined records leniently and return the readings that pass validation.

    Four format deviations are accepted: multiple messages in one array, whose indices become
    ``part_no``; differently cased field names; ``true`` and ``false`` as flags; and epoch seconds
    as timestamps. Nothing is imputed: messages that are truncated, lack a field or report a fault
    are not recovered.
    """
    value = parse_json_variant(F.col("record_value"))
    messages = F.coalesce(
        F.try_variant_get(value, "$", "array<variant>"), F.array(value)
    )
    raw_flag, raw_ts = F.col("flag"), F.col("stamp")
    boolean_flag = F.when(raw_flag == "true", 1).when(raw_flag == "false", 0)
    epoch_ts = F.when(
        raw_ts.rlike(_EPOCH_SECONDS_PATTERN),
        F.timestamp_seconds(raw_ts.try_cast("bigint")),
    )
    return (
        quarantined.select(
            *_PROVENANCE_COLUMNS, F.posexplode(messages).alias("part_no", "message")
        )
        .withColumns(
            {
                "flag": _get_string_at_path("payload", "occupied"),
                "stamp": _get_string_at_path("timestamp"),
            }
        )
        .select(
            *_PROVENANCE_COLUMNS,
            "part_no",
            _get_string_at_path("nodeid").alias("node_id"),
            F.coalesce(parse_integer(raw_flag), boolean_flag).alias("occupied"),
            F.coalesce(parse_timestamp(raw_ts), epoch_ts).alias("event_time"),
        )
        .filter(is_valid() & F.col("event_time").isNotNull())
    )


def _get_string_at_path(*path: str) -> Column:
    """Extract a ``message`` field as a string, ignoring case. ``path`` must be lowercase."""
    return F.try_variant_get(
        reduce(_get_field_ignore_case, path, F.col("message")), "$", "string"
    )


def _get_field_ignore_case(value: Column, name: str) -> Column:
    """Look up an object field case-insensitively. Return null unless exactly one field matches."""
    matches = F.map_filter(
        get_object_fields(value), lambda key, _: F.lower(key) == name
    )
    return F.when(F.size(matches) == 1, F.get(F.map_values(matches), 0))


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from the messages that fail validation, across all lanes."""
    validated = validate_readings(read_lanes(spark, data_dir))
    return recover_quarantined_readings(validated.filter(F.col("reason").isNotNull()))
