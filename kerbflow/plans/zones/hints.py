"""Zone suggestions for sensors that send readings but are missing from the zone map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.readings import get_readings_with_sensor_id
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships
from kerbflow.workspace import checkpoint_dataframe


def suggest_zones(records_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """For each unmapped sensor, suggest the zone with the most sensors on its most-used gateway.

    A gateway serves nearby slots, so its mapped sensors indicate the likely location.
    ``neighbour_share`` is that zone's share of their memberships; values near 1 mean high
    confidence. The zone is null if the gateway has no mapped sensors. Ties are broken by the
    lowest gateway and zone id.
    """
    sensor_gateways_df = checkpoint_dataframe(
        get_readings_with_sensor_id(records_df)
        .filter(F.col("gateway").isNotNull())
        .groupBy("node_id", "gateway")
        .count()
    )
    gateway_zones_df = (
        sensor_gateways_df.join(members_df, "node_id")
        .groupBy("gateway", "zone_id")
        .count()
        .groupBy("gateway")
        .agg(
            _most_frequent("zone_id"),
            (F.max("count") / F.sum("count")).alias("neighbour_share"),
        )
    )
    return (
        sensor_gateways_df.join(members_df, "node_id", "left_anti")
        .groupBy("node_id")
        .agg(F.sum("count").alias("message_count"), _most_frequent("gateway"))
        .join(gateway_zones_df, "gateway", "left")
        .select("node_id", "message_count", "gateway", "zone_id", "neighbour_share")
    )


def _most_frequent(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("count"), column)).alias(column)


def unmapped_zone_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a zone for each unmapped lane 1 sensor excluded from the zone totals."""
    records_df = read_table(spark, data_dir, "lane1_records")
    return suggest_zones(records_df, read_memberships(spark, data_dir))
