"""Feature expressions shared by the models."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.times import hour_of_day, is_weekday

DEFAULT_PROBABILITY = 0.5


def build_feature_vector(*features: Column) -> Column:
    """Assemble feature columns into an MLlib vector. All features must be non-null."""
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def positive_class_probability() -> Column:
    """Extract the probability of label 1 from a classifier's ``probability`` column."""
    return vector_to_array(F.col("probability"))[1]


def capped_fill_ratio(occupied_col: str) -> Column:
    """Return occupancy over ``capacity``, capped at 1 to limit the impact of double counting."""
    return F.least(F.col(occupied_col) / F.col("capacity"), F.lit(1.0))


def hour_bucket(timestamp: Column | str) -> Column:
    """Return the hour bucket: 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour_of_day(timestamp) + F.when(is_weekday(timestamp), 0).otherwise(24)
