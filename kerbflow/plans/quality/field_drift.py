"""Profiling of the JSON fields that gateways send, to detect schema drift caused by firmware."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.fields import (
    evaluate_once,
    parse_json_variant,
    get_object_fields,
    decode_utf8,
)
from kerbflow.functions.times import HOUR, floor_timestamp
from kerbflow.schemas import SLOT_MESSAGE_SCHEMA
from kerbflow.sources.tables import read_table

_PAYLOAD_FIELD = "payload"

# Maps variant type prefixes to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def count_fields_by_hour(records: DataFrame) -> DataFrame:
    """Count messages and gateways by hour, field and JSON type, for top-level and payload fields."""
    messages = records.select(
        floor_timestamp("broker_time", HOUR).alias("hour_start"),
        decode_utf8(F.col("record_key")).alias("gateway"),
        evaluate_once(
            get_object_fields(parse_json_variant(F.col("record_value")))
        ).alias("top"),
    )
    field_maps = F.create_map(
        F.lit(""),
        "top",
        F.lit(_PAYLOAD_FIELD),
        get_object_fields(F.col("top")[_PAYLOAD_FIELD]),
    )
    return (
        messages.select(
            "hour_start", "gateway", F.explode(field_maps).alias("parent", "fields")
        )
        .select(
            "hour_start",
            "gateway",
            "parent",
            F.explode("fields").alias("field_name", "value"),
        )
        .groupBy(
            "hour_start", "parent", "field_name", _json_type("value").alias("json_type")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("gateway").alias("gateway_count"),
        )
        .withColumn("declared", _is_declared_field())
    )


def _json_type(column: str) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(column), "<", 1)
    type_map = F.create_map(
        *[F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair]
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def _is_declared_field() -> Column:
    schema = StructType.fromDDL(SLOT_MESSAGE_SCHEMA)
    field_name = F.col("field_name")
    in_payload = field_name.isin(schema[_PAYLOAD_FIELD].dataType.names)
    return F.when(F.col("parent") == _PAYLOAD_FIELD, in_payload).otherwise(
        field_name.isin(schema.names)
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types sent on lane 1 in each hour."""
    return count_fields_by_hour(read_table(spark, data_dir, "lane1_records"))
