"""Group zones into areas: connected components of zones linked by shared sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.components import connected_components
from kerbflow.sources.zone_file import read_memberships
from kerbflow.workspace import checkpoint_dataframe


def group_zones_into_areas(memberships: DataFrame) -> DataFrame:
    """Return each zone with its area ID and the area's zone and sensor counts.

    The area ID is the minimum zone ID in the area. Each sensor adds an edge from each of its zones
    to its home zone, the one with the lowest ID. This yields the same components as linking all
    pairs, and ensures each sensor is counted in exactly one zone.
    """
    home_zones = memberships.groupBy("node_id").agg(F.min("zone_id").alias("home_zone"))
    edges = checkpoint_dataframe(
        memberships.join(home_zones, "node_id").groupBy("zone_id", "home_zone").count()
    )
    components = connected_components(
        edges.select("zone_id", "home_zone").toDF("a", "b")
    )
    home_sensor_count = F.when(
        F.col("zone_id") == F.col("home_zone"), F.col("count")
    ).otherwise(0)
    zones = checkpoint_dataframe(
        edges.groupBy("zone_id")
        .agg(F.sum(home_sensor_count).alias("own_sensors"))
        .join(components.toDF("zone_id", "component"), "zone_id", "left")
        .withColumn("component", F.coalesce("component", "zone_id"))
    )
    areas = zones.groupBy("component").agg(
        F.min("zone_id").alias("area_id"),
        F.count("*").alias("area_zones"),
        F.sum("own_sensors").alias("area_sensors"),
    )
    return zones.join(areas, "component").select(
        "zone_id", "area_id", "area_zones", "area_sensors"
    )


def overlapping_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mapped zones into areas whose totals can be summed without double-counting slots."""
    return group_zones_into_areas(read_memberships(spark, data_dir))
