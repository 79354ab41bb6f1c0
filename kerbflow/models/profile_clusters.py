"""Cluster car parks by weekday occupancy profile, e.g. into office, retail and residential."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import hour_of_day, is_weekday
from kerbflow.operators.reports import with_capacity
from kerbflow.sources.tables import read_table, read_hourly_peaks
from kerbflow.workspace import checkpoint_dataframe

_HOURS = range(24)


def working_day_profiles(peaks: DataFrame, carparks: DataFrame) -> DataFrame:
    """Return the mean weekday fill ratio by hour of day for car parks with data for all 24 hours."""
    return (
        with_capacity(peaks.filter(is_weekday("hour_start")), carparks)
        .groupBy("carpark_id", hour_of_day("hour_start").alias("hour"))
        .agg((F.sum("peak") / F.sum("capacity")).alias("fill"))
        .groupBy("carpark_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "fill")))["fill"].alias(
                "profile"
            ),
            F.avg("fill").alias("mean_fill"),
        )
        .filter(F.size("profile") == len(_HOURS))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster the profiles with k-means. Each cluster's ID is its smallest ``carpark_id``.

    A single initialisation can converge to a local optimum that merges two groups and splits a
    third, so the lowest-cost model of ``num_inits`` runs is used.
    """
    profiles = checkpoint_dataframe(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("prediction", F.lit(0))
    else:
        models = [
            KMeans(k=num_clusters, seed=seed, maxIter=50).fit(profiles)
            for seed in range(num_inits)
        ]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    centroids = assignments.groupBy("prediction").agg(
        F.min("carpark_id").alias("cluster_id"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(centroids, "prediction").select(
        "carpark_id",
        "mean_fill",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def carpark_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the car parks in the long-term store into at most four clusters."""
    carparks = read_table(spark, data_dir, "carparks")
    return cluster_profiles(
        working_day_profiles(read_hourly_peaks(spark, data_dir), carparks)
    )
