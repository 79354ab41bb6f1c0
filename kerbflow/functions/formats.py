"""Output formats expected by feed consumers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}


def to_json_record(fields: Mapping[str, Column]) -> Column:
    """Serialize fields to JSON in order, omitting nulls. Timestamps are UTC, to the millisecond."""
    aliased_columns = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*aliased_columns), _JSON_OPTIONS)


def format_led_line(total: Column) -> Column:
    """Pad a total for the LED board with one leading and two trailing spaces. Null stays null."""
    return F.when(total.isNotNull(), F.format_string(" %d  ", total))
