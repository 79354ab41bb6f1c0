"""Score each incoming report with the probability that its car park is full in the next hour."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import files
from kerbflow.functions.levels import is_full
from kerbflow.functions.times import HOUR, to_micros, shift_timestamp, floor_timestamp
from kerbflow.models.features import (
    DEFAULT_PROBABILITY,
    capped_fill_ratio,
    hour_bucket,
    build_feature_vector,
)
from kerbflow.operators.lookup import lookup_join
from kerbflow.operators.reports import (
    REPORT_KEY,
    complete_reports,
    compute_hourly_peaks,
    with_capacity,
)
from kerbflow.sources.tables import read_table
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import checkpoint_dataframe, checkpoint_to_parquet

SCORING_PERIOD = timedelta(days=7)

_BASELINE_KEY = ("carpark_id", "slot")
_BASELINE_SCHEMA = (
    "carpark_id bigint, slot int, usual_fill double, usual_next_fill double"
)
_FEATURE_COLUMNS = ("fill", "usual_fill", "usual_next_fill")
# All features are in [0, 1]. For training they are quantised to this many steps.
_GRID_STEPS = 40


@dataclass(frozen=True)
class FullProbabilityModel:
    """A logistic regression on a report's fill ratio and its car park's historical baselines.

    ``habits`` holds the baselines: the mean fill ratio and the mean next-hour peak fill ratio per
    car park and time of day. ``regression`` is None if there was no training data.
    """

    habits: DataFrame
    regression: GeneralizedLinearRegressionModel | None

    @classmethod
    def train(cls, reports: DataFrame, carparks: DataFrame) -> FullProbabilityModel:
        """Train the model on complete reports.

        Examples are aggregated into a fixed-size feature grid. The optimiser iterates over the
        grid, so the history is scanned twice regardless of the number of iterations.
        """
        hour_start = floor_timestamp("report_time", HOUR).alias("hour_start")
        examples = checkpoint_to_parquet(
            reports.select("carpark_id", hour_start, "occupancy")
            .distinct()
            .join(
                compute_next_hour_labels(reports, carparks),
                ["carpark_id", "hour_start"],
            )
            .withColumns(
                {
                    "slot": hour_bucket("hour_start"),
                    "fill": capped_fill_ratio("occupancy"),
                }
            )
        )
        baselines = checkpoint_dataframe(
            examples.groupBy(*_BASELINE_KEY).agg(
                F.avg("fill").alias("usual_fill"),
                F.avg("next_fill").alias("usual_next_fill"),
            )
        )
        if baselines.isEmpty():
            return cls(baselines, None)
        binned_features = [
            (F.rint(F.col(name) * _GRID_STEPS) / _GRID_STEPS).alias(name)
            for name in _FEATURE_COLUMNS
        ]
        grid = checkpoint_dataframe(
            examples.join(baselines, list(_BASELINE_KEY))
            .groupBy(*binned_features)
            .agg(
                F.avg(F.col("was_full").cast("int")).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1e-5, tol=1e-2, maxIter=15
        )
        return cls(baselines, estimator.fit(_with_features(grid)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.habits.write.parquet(f"{path}/habits")
        if self.regression:
            self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FullProbabilityModel:
        """Load a saved model."""
        baselines = spark.read.schema(_BASELINE_SCHEMA).parquet(f"{path}/habits")
        model_paths = files.glob_paths(spark, f"{path}/regression")
        return cls(
            baselines,
            (
                GeneralizedLinearRegressionModel.load(model_paths[0])
                if model_paths
                else None
            ),
        )

    def score(self, reports: DataFrame, carparks: DataFrame) -> DataFrame:
        """Predict ``full_chance`` for a batch or stream of complete reports.

        Reports from car parks without a positive capacity are dropped.
        """
        capacities = carparks.filter(F.col("capacity") > 0).select(
            "carpark_id", "capacity"
        )
        enriched = lookup_join(reports, capacities, ["carpark_id"]).withColumns(
            {"slot": hour_bucket("report_time"), "fill": capped_fill_ratio("occupancy")}
        )
        if self.regression:
            with_baselines = lookup_join(
                enriched, self.habits, _BASELINE_KEY, how="left"
            )
            scored = self.regression.transform(_with_features(with_baselines))
        else:
            scored = enriched.withColumn("prediction", F.lit(DEFAULT_PROBABILITY))
        return scored.select(
            "partition_no",
            "record_offset",
            *REPORT_KEY,
            F.col("prediction").alias("full_chance"),
        )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Missing baselines default to the current fill ratio."""
    features = [F.coalesce(name, "fill") for name in _FEATURE_COLUMNS]
    return df.withColumn("features", build_feature_vector(*features))


def compute_next_hour_labels(reports: DataFrame, carparks: DataFrame) -> DataFrame:
    """Label each car park and ``hour_start`` with the next hour's ``next_fill`` and ``was_full``."""
    return with_capacity(compute_hourly_peaks(reports), carparks).select(
        "carpark_id",
        shift_timestamp("hour_start", -HOUR).alias("hour_start"),
        "capacity",
        capped_fill_ratio("peak").alias("next_fill"),
        is_full("peak", "capacity").alias("was_full"),
    )


def score_feed(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
) -> DataFrame:
    """Score the totals feed with a saved model, appending each score once to the job's output."""
    run = StreamRun(spark, data_dir, "score_feed", deployment)
    return _run_scoring_stream(run, run.records("feed_records"), model_dir)


def full_carpark_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the feed's last week, then stream that week through the saved model.

    The ground-truth label ``was_full`` is joined to the stored scores afterwards.
    """
    run = StreamRun(spark, data_dir, "full_carpark_scoring_stream", TRIAL_DEPLOYMENT)
    records = read_table(spark, data_dir, "feed_records")
    carparks = read_table(spark, data_dir, "carparks")
    max_broker_micros = records.agg(F.max(F.unix_micros("broker_time"))).first()[0] or 0
    is_train = F.col("broker_time") < F.timestamp_micros(
        F.lit(max_broker_micros - to_micros(SCORING_PERIOD))
    )
    reports = checkpoint_to_parquet(complete_reports(records))
    model_dir = f"{run.folder}/model"
    FullProbabilityModel.train(reports.filter(is_train), carparks).save(model_dir)

    scores = _run_scoring_stream(
        run, run.records("feed_records").filter(~is_train), model_dir
    )
    return (
        scores.withColumn("hour_start", floor_timestamp("report_time", HOUR))
        .join(
            compute_next_hour_labels(reports, carparks),
            ["carpark_id", "hour_start"],
            "left",
        )
        .select(*scores.columns, "was_full")
    )


def _run_scoring_stream(
    run: StreamRun, records: DataFrame, model_dir: str
) -> DataFrame:
    model = FullProbabilityModel.load(run.spark, model_dir)
    carparks = read_table(run.spark, run.data_dir, "carparks")
    return run.append(model.score(complete_reports(records), carparks))
