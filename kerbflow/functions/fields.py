"""Parsers for untrusted message fields. Each returns null where a plain cast would fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?\z"
)
_MAX_NAIVE_TIMESTAMP_LENGTH = len("2024-05-14 20:07:00.000")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that the projected column is evaluated only once per row.

    Catalyst inlines a projected expression into every pushed-down filter, which would parse a
    message once per predicate. It skips nondeterministic expressions, so the value is guarded by
    an always-true check on the partition id. Column pruning still applies, but any filter that
    should be pushed down to the scan must be applied before this projection.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def parse_json_variant(raw: Column) -> Column:
    """Parse bytes as a variant, returning null unless they are one complete UTF-8 JSON value."""
    return F.try_parse_json(decode_utf8(raw))


def get_object_fields(variant: Column) -> Column:
    """Return a variant's fields as a map, or null if it isn't an object."""
    return F.try_variant_get(variant, "$", "map<string, variant>")


def is_json_object(raw: Column) -> Column:
    """Return whether the bytes are one complete UTF-8 JSON object."""
    return get_object_fields(parse_json_variant(raw)).isNotNull()


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing surrounding spaces and leading zeros."""
    return F.when(
        text.isin("0", "1") | text.rlike(_INTEGER_PATTERN), text.try_cast("int")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a full timestamp with at most millisecond precision. The time zone defaults to UTC."""
    has_timezone = text.endswith("Z") | (
        F.octet_length(text) > _MAX_NAIVE_TIMESTAMP_LENGTH
    )
    with_timezone = F.when(has_timezone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp"))
