"""Classify faulty sensors from their message patterns, using technicians' checks as labels."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.models.features import (
    DEFAULT_PROBABILITY,
    build_feature_vector,
    positive_class_probability,
)
from kerbflow.operators.ranking import get_latest_per_key
from kerbflow.plans.quality.sensor_health import compute_sensor_health
from kerbflow.sources.tables import read_table
from kerbflow.workspace import checkpoint_dataframe

# Labels whose check_id is divisible by this value are held out for testing.
_TEST_SPLIT_MODULUS = 3


def get_latest_fault_labels(checks: DataFrame) -> DataFrame:
    """Return each sensor's latest non-null ``faulty`` label and ``data_split`` (train or test)."""
    labels = checks.filter(F.col("faulty").isNotNull()).drop("remark")
    split = F.when(F.col("check_id") % _TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    latest_labels = get_latest_per_key(labels, ["node_id"], ["checked_at", "check_id"])
    return latest_labels.select("node_id", split.alias("data_split"), "faulty")


def _build_fault_features() -> Column:
    """Build health features for message loss, corruption, flooding, flapping and stuck values."""
    active_minutes = F.col("minutes_heard")
    message_count = F.col("message_count")
    return build_feature_vector(
        active_minutes,
        F.col("invalid_count") / message_count,
        message_count / active_minutes,
        F.col("change_count") / active_minutes,
        F.col("peak_changes"),
        F.col("longest_steady_seconds"),
    )


def score_sensor_faults(
    health: DataFrame, checks: DataFrame, seed: int = 1
) -> DataFrame:
    """Score every sensor in ``health`` with a random forest fitted on the train split only."""
    with_labels = checkpoint_dataframe(
        health.join(get_latest_fault_labels(checks), "node_id", "left")
    )
    sensors = with_labels.fillna({"data_split": "unchecked"}).withColumn(
        "features", _build_fault_features()
    )
    train_df = sensors.filter(F.col("data_split") == "train")
    score = F.lit(DEFAULT_PROBABILITY)
    if train_df.agg(F.some("faulty") & ~F.every("faulty")).first()[0]:
        # Use feature subsampling only. Bootstrapping would make the trees depend on partitioning.
        forest = RandomForestClassifier(
            numTrees=60, maxDepth=6, minInstancesPerNode=3, bootstrap=False, seed=seed
        )
        model = forest.fit(train_df.withColumn("label", F.col("faulty").cast("double")))
        sensors = model.transform(sensors)
        score = positive_class_probability()
    return sensors.select("node_id", "data_split", "faulty", score.alias("fault_score"))


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fault score for every sensor with readings in lane 1."""
    health = compute_sensor_health(read_table(spark, data_dir, "lane1_records"))
    return score_sensor_faults(health, read_table(spark, data_dir, "sensor_checks"))
