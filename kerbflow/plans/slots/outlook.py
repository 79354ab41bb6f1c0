"""Forecast zone occupancy and availability 15 minutes ahead."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.readings import get_last_occupancy_per_minute
from kerbflow.sources.tables import read_table
from kerbflow.sources.zone_file import read_memberships


def count_zone_transitions(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count each zone's one-minute transitions from ``taken_now`` to ``taken_next`` as ``weight``.

    A minute with no immediate successor adds a zero-weight self-transition, so that every
    observed state of a zone appears in the output.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("minute_no")
    has_successor = (
        F.lead("minute_no").over(zone_window) - F.col("minute_no")
    ).eqNullSafe(1)
    next_state = F.coalesce(
        F.when(has_successor, F.lead("taken_now").over(zone_window)), "taken_now"
    )
    return (
        get_last_occupancy_per_minute(records)
        .join(memberships, "node_id")
        .groupBy("zone_id", "minute_no")
        .agg(F.sum("occupied").cast("int").alias("taken_now"))
        .withColumns({"taken_next": next_state, "is_followed": has_successor})
        .groupBy("zone_id", "taken_now", "taken_next")
        .agg(F.count_if("is_followed").alias("weight"))
    )


def compute_markov_forecast(
    transitions: DataFrame, minutes_ahead: int = 15
) -> DataFrame:
    """Forecast expected occupancy and the probability of availability after ``minutes_ahead``.

    Returns one row per zone and starting state. A zone has availability in any state below its
    maximum observed occupancy. States with no observed outgoing transitions are absorbing.
    A zone's chain has at most one transition per observed minute, regardless of traffic, so it
    fits in one row and all steps run without a shuffle.
    """
    # Self-loops make every state a transition target, so dense ranks match array indices.
    transition = F.struct("taken_next", "weight")
    self_loop = F.struct(
        F.col("taken_now").alias("taken_next"), F.lit(0).cast("bigint").alias("weight")
    )
    target_index = (
        F.dense_rank().over(Window.partitionBy("zone_id").orderBy("taken_next")) - 1
    )
    chains = (
        transitions.select(
            "zone_id", "taken_now", F.inline(F.array(transition, self_loop))
        )
        .withColumn("place", target_index)
        .groupBy("zone_id", "taken_now")
        .agg(
            F.sum("weight").alias("total"),
            F.sort_array(
                F.collect_list(F.when(F.col("weight") > 0, F.struct("place", "weight")))
            ).alias("moves"),
        )
        .groupBy("zone_id")
        .agg(
            F.max("taken_now").alias("greatest"),
            F.sort_array(F.collect_list(F.struct("taken_now", "total", "moves"))).alias(
                "states"
            ),
        )
    )
    states = F.col("states")
    occupancies = states["taken_now"]
    has_availability = F.transform(
        occupancies, lambda occupancy: occupancy < F.col("greatest")
    )
    forecast = F.arrays_zip(
        occupancies.alias("taken_now"),
        _expected_values(states, occupancies, minutes_ahead).alias("expected_taken"),
        _expected_values(states, has_availability, minutes_ahead).alias(
            "chance_of_room"
        ),
    )
    return chains.select("zone_id", F.inline(forecast))


def _expected_values(states: Column, values: Column, steps: int) -> Column:
    """Return the expectation of ``values`` after ``steps`` transitions from each starting state."""

    def step_backward(next_values: Column, _: Column) -> Column:
        def compute_expectation(state: Column, index: Column) -> Column:
            weighted_sum = F.aggregate(
                state["moves"],
                F.lit(0.0),
                lambda acc, transition: acc
                + transition["weight"] * next_values[transition["place"]],
            )
            return F.coalesce(
                F.try_divide(weighted_sum, state["total"]), next_values[index]
            )

        return F.transform(states, compute_expectation)

    return F.aggregate(
        F.array_repeat(F.lit(0), steps), values.cast("array<double>"), step_backward
    )


def zone_occupancy_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast zone occupancy 15 minutes ahead with a per-minute Markov chain fitted to lane 1."""
    records = read_table(spark, data_dir, "lane1_records")
    return compute_markov_forecast(
        count_zone_transitions(records, read_memberships(spark, data_dir))
    )
