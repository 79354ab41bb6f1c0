"""Time series analysis of hourly car park peaks: gap filling, outliers and a daily forecast."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    HOUR,
    hour_of_day,
    is_weekday,
    window_index_to_start,
    to_window_index,
)
from kerbflow.operators.reports import with_capacity
from kerbflow.sources.tables import read_table, read_hourly_peaks

# A bad timestamp can create a gap of decades, so generate hours in blocks to keep arrays small.
_HOURS_PER_BLOCK = 1_000
_SEASON_HOURS = 24


def resample_hourly(peaks: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return every hour from a car park's first peak to its last, interpolating short gaps linearly."""
    carpark_window = Window.partitionBy("carpark_id").orderBy("hour_no")
    step, distance = F.col("step"), F.col("distance")
    origin = (
        F.when(step == 0, "reported")
        .when(distance - 1 <= max_gap_hours, "interpolated")
        .otherwise("missing")
    )
    interpolated = F.col("peak") + F.col("rise").cast("double") * step / distance
    return (
        peaks.withColumn("hour_no", to_window_index("hour_start", HOUR))
        .withColumn(
            "distance", F.lead("hour_no").over(carpark_window) - F.col("hour_no")
        )
        .withColumn("rise", F.lead("peak").over(carpark_window) - F.col("peak"))
        .fillna({"distance": 1, "rise": 0})
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), distance - 1, F.lit(_HOURS_PER_BLOCK))),
        )
        .withColumn(
            "block_end", F.least(F.col("block") + _HOURS_PER_BLOCK, distance) - 1
        )
        .withColumn("step", F.explode(F.sequence("block", "block_end")))
        .select(
            "carpark_id",
            window_index_to_start(F.col("hour_no") + step, HOUR).alias("hour_start"),
            F.when(origin != "missing", interpolated).alias("occupancy"),
            origin.alias("origin"),
        )
    )


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to a regular hourly series, interpolating gaps of up to six hours."""
    return resample_hourly(read_hourly_peaks(spark, data_dir))


def detect_outliers(
    peaks: DataFrame,
    carparks: DataFrame,
    min_peers: int = 5,
    mad_multiplier: float = 5,
    capacity_fraction: float = 0.25,
) -> DataFrame:
    """Return the peaks that deviate strongly from their peer group's median (``usual``).

    Peers share the car park, hour of day and weekday flag. An outlier's deviation must exceed both
    a multiple of the median absolute deviation (MAD, ``spread``) and a fraction of the capacity.
    """
    peer_window = Window.partitionBy("carpark_id", "hour_of_day", "is_working_day")
    deviation = F.abs(F.col("peak") - F.col("usual"))
    threshold = F.greatest(
        mad_multiplier * F.col("spread"), capacity_fraction * F.col("capacity")
    )
    return (
        with_capacity(peaks, carparks)
        .withColumn("hour_of_day", hour_of_day("hour_start"))
        .withColumn("is_working_day", is_weekday("hour_start"))
        .withColumns(
            {
                "usual": F.median("peak").over(peer_window),
                "peers": F.count("*").over(peer_window),
            }
        )
        .withColumn("spread", F.median(deviation).over(peer_window))
        .filter((F.col("peers") >= min_peers) & (deviation > threshold))
        .withColumn(
            "direction", F.when(F.col("peak") > F.col("usual"), "high").otherwise("low")
        )
        .select("carpark_id", "hour_start", "peak", "usual", "spread", "direction")
    )


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which a car park's occupancy was unusually high or low."""
    return detect_outliers(
        read_hourly_peaks(spark, data_dir), read_table(spark, data_dir, "carparks")
    )


def forecast_with_seasonal_smoothing(
    peaks: DataFrame, level_smoothing: float = 0.05, seasonal_smoothing: float = 0.3
) -> DataFrame:
    """Forecast the 24 hours after each car park's last peak by additive exponential smoothing.

    Each peak updates the level and its hour-of-day seasonal term by a fraction of the error. Updates
    are sequential, so each car park's series is collected and aggregated in a single row. The array
    grows by at most 8,784 points a year.
    """
    forecast_offsets = F.sequence(F.lit(1), F.lit(_SEASON_HOURS))

    def build_state(level: Column, seasonal_terms: Column) -> Column:
        return F.struct(level.alias("level"), seasonal_terms.alias("terms"))

    def predict(state: Column, timestamp: Column) -> Column:
        return state["level"] + state["terms"][hour_of_day(timestamp)]

    def update_state(state: Column, point: Column) -> Column:
        error = point["peak"] - state["level"] - state["terms"][point["hour"]]

        def update_term(term: Column, hour: Column) -> Column:
            return F.when(
                hour == point["hour"], term + seasonal_smoothing * error
            ).otherwise(term)

        return build_state(
            state["level"] + level_smoothing * error,
            F.transform(state["terms"], update_term),
        )

    point = F.struct("hour_start", hour_of_day("hour_start").alias("hour"), "peak")
    series = F.col("series")
    initial_state = build_state(
        series[0]["peak"].cast("double"), F.array_repeat(F.lit(0.0), _SEASON_HOURS)
    )
    hour_start = window_index_to_start(
        to_window_index("last_hour", HOUR) + F.col("ahead"), HOUR
    )
    return (
        peaks.groupBy("carpark_id")
        .agg(
            F.sort_array(F.collect_list(point)).alias("series"),
            F.max("hour_start").alias("last_hour"),
            F.count("*").alias("peaks_used"),
        )
        .withColumn("model", F.aggregate(series, initial_state, update_state))
        .withColumn("ahead", F.explode(forecast_offsets))
        .select(
            "carpark_id",
            hour_start.alias("hour_start"),
            F.greatest(predict(F.col("model"), hour_start), F.lit(0.0)).alias(
                "forecast"
            ),
            "peaks_used",
        )
    )


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each car park's next 24 hourly peaks."""
    return forecast_with_seasonal_smoothing(read_hourly_peaks(spark, data_dir))
