"""Forecast each car park's peak occupancy for the next hour."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import DAY, HOUR, shift_timestamp, to_window_index
from kerbflow.models.features import (
    capped_fill_ratio,
    hour_bucket,
    build_feature_vector,
)
from kerbflow.operators.reports import with_capacity
from kerbflow.sources.tables import read_table, read_hourly_peaks
from kerbflow.workspace import checkpoint_to_parquet

# Just enough regularisation to keep the fit well defined when a feature is constant.
_RIDGE_REG_PARAM = 1e-4


def predict_holdout(
    peaks: DataFrame, carparks: DataFrame, test_days: int = 7
) -> DataFrame:
    """Train on all but the last ``test_days`` dates and predict the held-out hourly peaks.

    One linear model for all car parks predicts the hour-over-hour change in fill ratio. Its
    features are the car park's baseline change at that time of day and the previous hour's
    deviation from its baseline. Baselines are medians over the training days only.
    """
    series = checkpoint_to_parquet(with_capacity(peaks, carparks))
    day = to_window_index("hour_start", DAY)
    last_day = series.agg(F.max(day)).first()[0] or 0
    is_test = day > last_day - test_days
    examples = checkpoint_to_parquet(
        _build_labeled_examples(series.withColumn("is_test", is_test))
    )
    features = build_feature_vector(F.col("usual_step"), F.col("surprise"))
    examples = examples.withColumn("features", features)
    train_df = examples.filter(~F.col("is_test"))
    test_df = examples.filter("is_test")

    if train_df.filter(F.col("usual_step") != 0).isEmpty():
        predictions = test_df.withColumn(
            "predicted_peak", F.col("previous_peak").cast("double")
        )
    else:
        regression = LinearRegression(
            labelCol="step", regParam=_RIDGE_REG_PARAM, solver="normal"
        )
        predicted_fill = F.greatest(
            F.least(F.col("previous_fill") + F.col("prediction"), F.lit(1)), F.lit(0)
        )
        predictions = regression.fit(train_df).transform(test_df)
        predictions = predictions.withColumn(
            "predicted_peak", predicted_fill * F.col("capacity")
        )
    return predictions.select(
        "carpark_id", "hour_start", "actual_peak", "previous_peak", "predicted_peak"
    )


def _build_labeled_examples(series: DataFrame) -> DataFrame:
    """Build the features and the ``step`` label for each hour whose previous hour has a peak."""
    baseline_window = Window.partitionBy("carpark_id", hour_bucket("hour_start"))
    lag_window = Window.partitionBy("carpark_id").orderBy("hour_start")
    lagged_row = F.lag(F.struct("hour_start", "peak", "fill", "usual")).over(lag_window)
    previous = F.col("previous")
    return (
        series.repartition("carpark_id")
        .withColumn("fill", capped_fill_ratio("peak"))
        .withColumn(
            "usual",
            F.median(F.when(~F.col("is_test"), F.col("fill"))).over(baseline_window),
        )
        .withColumn("previous", lagged_row)
        .filter(shift_timestamp(previous["hour_start"], HOUR) == F.col("hour_start"))
        .select(
            "carpark_id",
            "hour_start",
            "capacity",
            "is_test",
            F.col("peak").alias("actual_peak"),
            previous["peak"].alias("previous_peak"),
            previous["fill"].alias("previous_fill"),
            (F.col("fill") - previous["fill"]).alias("step"),
            F.zeroifnull(F.col("usual") - previous["usual"]).alias("usual_step"),
            F.zeroifnull(previous["fill"] - previous["usual"]).alias("surprise"),
        )
    )


def compute_mean_absolute_errors(predictions: DataFrame) -> Row:
    """Return the MAE, in slots, of the ``model`` and of the naive ``previous_hour`` forecast."""
    actual = F.col("actual_peak").cast("double")
    return predictions.agg(
        F.avg(F.abs(actual - F.col("predicted_peak"))).alias("model"),
        F.avg(F.abs(actual - F.col("previous_peak"))).alias("previous_hour"),
    ).first()


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the last week of history and print the model and naive MAE."""
    carparks = read_table(spark, data_dir, "carparks")
    predictions = predict_holdout(read_hourly_peaks(spark, data_dir), carparks)
    print(
        "Mean absolute error on the test week:",
        compute_mean_absolute_errors(predictions).asDict(),
    )
    return predictions
