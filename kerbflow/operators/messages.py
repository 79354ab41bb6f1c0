"""Parse the JSON values of broker records without failing the job on malformed input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.fields import evaluate_once, is_json_object, decode_utf8

_CORRUPT_RECORD_COLUMN = "_rejected_text"
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_parsed_message(records: DataFrame, schema: str) -> DataFrame:
    """Add ``message``: the value parsed with ``schema``, or null if it isn't a valid JSON object.

    ``from_json`` returns a partial result both for a type mismatch, which invalidates only that
    field, and for some truncated JSON, which invalidates the whole message. A second check
    distinguishes the two. It runs only on the few values that the parser flagged as corrupt.
    """
    json_text = decode_utf8(F.col("record_value"))
    parsed = F.from_json(
        json_text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    corrupt_record = F.col("message")[_CORRUPT_RECORD_COLUMN]
    valid_message = F.when(
        corrupt_record.isNull() | is_json_object(corrupt_record), F.col("message")
    )
    return records.withColumn("message", evaluate_once(parsed)).withColumn(
        "message", evaluate_once(valid_message)
    )
