"""Order each sensor's readings by arrival and run-length encode them."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import to_micros, micros_between
from kerbflow.operators.readings import valid_readings
from kerbflow.operators.sequences import (
    SLICE_COLUMN,
    KeyedSequences,
    running_total,
    slice_hot_keys,
)
from kerbflow.schemas import ARRIVAL_ORDER

# Columns that describe a run. A single reading is a run of length one.
RUN_COLUMNS = ("occupied", "first_at", "second_at", "last_at", "reading_count")


def build_sensor_sequences(
    source: DataFrame, decode: Callable[[DataFrame], DataFrame] | None = valid_readings
) -> KeyedSequences:
    """Group readings by sensor in arrival order. Pass ``decode=None`` if already decoded."""
    return slice_hot_keys([source], decode or (lambda df: df), "node_id", ARRIVAL_ORDER)


def compute_sensor_runs(
    readings: KeyedSequences,
    longest_pause: timedelta | None = None,
    open_runs: DataFrame | None = None,
) -> KeyedSequences:
    """Group consecutive readings with equal ``occupied`` into maximal runs, ordered by ``run_no``.

    Each run has ``RUN_COLUMNS``, whose timestamps are broker times, plus ``previous_occupied``
    (the preceding reading's state) and ``next_at`` (the following reading's time), if any.
    A gap ends a run only if it exceeds ``longest_pause``. ``open_runs`` holds each sensor's
    last run from earlier batches, which the new readings may extend.
    """
    broker_time = F.col("broker_time")
    initial_run_cols = {
        "first_at": broker_time,
        "second_at": F.lit(None).cast("timestamp"),
        "last_at": broker_time,
        "reading_count": F.lit(1).cast("bigint"),
    }
    partial_runs = readings.transform(lambda df: df.withColumns(initial_run_cols))
    if open_runs is not None:
        partial_runs = partial_runs.preceded_by(
            open_runs.select("node_id", *RUN_COLUMNS)
        )
    return partial_runs.condense(
        partial(_merge_partial_runs, longest_pause=longest_pause), order=["run_no"]
    )


def is_arrival() -> Column:
    """Return whether a run starts with a car arriving (a free-to-occupied transition)."""
    return (F.col("occupied") == 1) & F.col("previous_occupied").eqNullSafe(0)


def is_departure() -> Column:
    """Return whether a run starts with a car leaving (an occupied-to-free transition)."""
    return (F.col("occupied") == 0) & F.col("previous_occupied").eqNullSafe(1)


def _merge_partial_runs(
    pieces: KeyedSequences, longest_pause: timedelta | None
) -> DataFrame:
    """Merge adjacent partial runs that belong to the same run."""
    is_continuation = F.col("occupied").eqNullSafe(F.col("previous.occupied"))
    if longest_pause is not None:
        is_continuation &= micros_between("previous.last_at", "first_at") <= to_micros(
            longest_pause
        )
    numbered = pieces.with_neighbours("occupied", "first_at", "last_at").with_running(
        {"run_no": running_total((~is_continuation).cast("bigint"))}
    )
    second_at = F.when(is_continuation, F.col("first_at")).otherwise(F.col("second_at"))
    aggregations = {
        "occupied": F.min("occupied"),
        "first_at": F.min("first_at"),
        "second_at": F.min(second_at),
        "last_at": F.max("last_at"),
        "reading_count": F.sum("reading_count"),
        "previous_occupied": F.min(
            F.when(~is_continuation, F.col("previous.occupied"))
        ),
        "next_at": F.when(F.every(F.col("next").isNotNull()), F.max("next.first_at")),
    }
    if pieces.sliced:
        aggregations[SLICE_COLUMN] = F.min(SLICE_COLUMN)
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return numbered.rows.groupBy(*pieces.keys, "run_no").agg(*agg_exprs)
