"""Skew-tolerant ordered window operations per key, such as looking up the previous reading.

A window partitioned by ``node_id`` sends all rows of a sensor to one task, and one faulty sensor
can produce a third of a lane. This module splits hot keys into consecutive *slices* of bounded
size. Windows run per slice, and only boundary rows are grouped to carry values between slices.
Other keys are not split, and without hot keys the query plan is that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.operators.hot_keys import (
    SAMPLE_ROWS_PER_SLICE,
    estimate_sort_tasks,
    sample_sources,
)

SLICE_COLUMN = "slice_no"

_STAYS_IN_SLICE_COLUMN = "stays_in_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: ``fold`` aggregates rows, ``join`` merges earlier and later results."""

    value: Column
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def running_total(value: Column) -> RunningAggregate:
    """Build a cumulative sum of a non-null value."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier, F.lit(0)) + later
    )


def running_latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class KeyedSequences:
    """Rows that are ordered, without ties, within each key.

    If ``sliced``, the rows also have a ``slice_no`` column, which sorts before ``order``.
    If hot keys were split, ``later_slices`` holds the key and number of each slice after the first.
    If set, ``tasks`` is the partition count for each window, overriding the session default.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool = False
    later_slices: DataFrame | None = None
    tasks: int | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> KeyedSequences:
        """Apply a function that filters the rows or adds columns."""
        return replace(self, rows=func(self.rows))

    def preceded_by(self, seeds: DataFrame) -> KeyedSequences:
        """Prepend one seed row per key, such as the state from earlier batches.

        Seed rows omit the order columns, so they come first because nulls sort first.
        """
        if self.sliced:
            seeds = seeds.withColumn(SLICE_COLUMN, F.lit(0))
        return replace(
            self, rows=self.rows.unionByName(seeds, allowMissingColumns=True)
        )

    def per_slice(self) -> KeyedSequences:
        """Treat each slice as a separate sequence. An unsplit key becomes slice 0."""
        df = self.rows if self.sliced else self.rows.withColumn(SLICE_COLUMN, F.lit(0))
        return KeyedSequences(
            df, (*self.keys, SLICE_COLUMN), self.order, tasks=self.tasks
        )

    def meeting(self, condition: Column) -> KeyedSequences:
        """Group the few matching rows into one sequence per key; the rest stay in their slices."""
        df = self.rows.withColumn(
            _STAYS_IN_SLICE_COLUMN, F.when(~condition, F.col(SLICE_COLUMN))
        )
        return KeyedSequences(
            df,
            (*self.keys, _STAYS_IN_SLICE_COLUMN),
            (SLICE_COLUMN, *self.order),
            tasks=self.tasks,
        )

    def with_neighbours(self, *columns: str) -> KeyedSequences:
        """Add ``previous`` and ``next`` structs of ``columns``, null where no such row exists."""
        values = F.struct(*columns)
        offset_exprs = {"previous": F.lag(values), "next": F.lead(values)}
        df = self._by_slice(self.rows).withColumns(
            {
                name: expr.over(self._within_slice())
                for name, expr in offset_exprs.items()
            }
        )
        if self.sliced:
            is_boundary = F.col("previous").isNull() | F.col("next").isNull()
            df, boundary_window = self._across_slices(df, is_boundary)
            df = df.withColumns(
                {
                    name: F.coalesce(name, expr.over(boundary_window))
                    for name, expr in offset_exprs.items()
                }
            ).drop(_STAYS_IN_SLICE_COLUMN)
        return replace(self, rows=df)

    def with_running(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> KeyedSequences:
        """Add running aggregates over each key's rows, up to and including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_aggs = {
            name: agg.fold(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
        if not self.sliced:
            return replace(self, rows=self._by_slice(self.rows).withColumns(slice_aggs))

        # Aggregate the preceding slices on each slice's last row, then propagate to its other rows.
        closes_slice = F.col("closes_slice")
        is_last = F.lead(SLICE_COLUMN).over(self._within_slice()).isNull()
        df = self._by_slice(self.rows).withColumns(
            {**slice_aggs, "closes_slice": is_last}
        )
        df, boundary_window = self._across_slices(df, closes_slice)
        preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN)
        preceding_aggs = {
            f"{name}_earlier": F.when(
                closes_slice, agg.fold(F.col(name)).over(preceding_window)
            )
            for name, agg in aggregates.items()
        }
        merged_aggs = {
            name: agg.join(F.max(f"{name}_earlier").over(slice_window), F.col(name))
            for name, agg in aggregates.items()
        }
        df = self._by_slice(df.withColumns(preceding_aggs)).withColumns(merged_aggs)
        return replace(
            self, rows=df.drop("closes_slice", _STAYS_IN_SLICE_COLUMN, *preceding_aggs)
        )

    def filled_forward(self, column: str) -> KeyedSequences:
        """Return the result of ``per_slice`` with nulls in ``column`` forward-filled per key.

        Intended for sparse columns. Each slice's initial value is computed from the non-null
        rows alone, so all other rows are shuffled only once.
        """
        fill_aggs = {column: running_latest(F.col(column))}
        if self.later_slices is None:
            return self.with_running(fill_aggs).per_slice()
        is_seed = F.col(self.order[0]).isNull()
        non_null_rows = self.rows.filter(F.col(column).isNotNull())
        sparse_rows = non_null_rows.unionByName(
            self.later_slices, allowMissingColumns=True
        )
        seeds = (
            replace(self, rows=sparse_rows, tasks=None)
            .with_running(fill_aggs)
            .rows.filter(is_seed)
        )
        filled = self.transform(seeds.unionByName).per_slice().with_running(fill_aggs)
        return filled.transform(lambda df: df.filter(~is_seed))

    def condense(
        self,
        reducer: Callable[[KeyedSequences], DataFrame],
        order: Sequence[str] | None = None,
    ) -> KeyedSequences:
        """Apply ``reducer`` to each slice, then again to each key's partial results.

        ``reducer`` must accept its own output, which is ordered by ``order``. Most rows are then
        shuffled once, and only the partial results need cross-slice processing.
        """
        order = tuple(order or self.order)
        if not self.sliced:
            return KeyedSequences(reducer(self), self.keys, order)
        partials = reducer(self.per_slice())
        return KeyedSequences(
            reducer(KeyedSequences(partials, self.keys, order, True)),
            self.keys,
            order,
            True,
        )

    def _slice_key(self) -> tuple[str, ...]:
        return (*self.keys, SLICE_COLUMN) if self.sliced else self.keys

    def _dealt(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        return df.repartition(self.tasks, *partition_columns) if self.tasks else df

    def _by_slice(self, df: DataFrame) -> DataFrame:
        return self._dealt(df, *self._slice_key())

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self.order)

    def _across_slices(
        self, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the prepared DataFrame and a window over each key's matching rows across slices.

        Rows that don't match ``condition`` remain partitioned by slice.
        """
        df = df.withColumn(
            _STAYS_IN_SLICE_COLUMN, F.when(~condition, F.col(SLICE_COLUMN))
        )
        partition_by = (*self.keys, _STAYS_IN_SLICE_COLUMN)
        return self._dealt(df, *partition_by), Window.partitionBy(
            *partition_by
        ).orderBy(SLICE_COLUMN, *self.order)


def slice_sequences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_no: Column
) -> KeyedSequences:
    """Split sequences by ``slice_no``, which must bound slice size and not decrease along ``order``."""
    return KeyedSequences(
        df.withColumn(SLICE_COLUMN, slice_no), tuple(keys), tuple(order), sliced=True
    )


def slice_hot_keys(
    sources: Sequence[DataFrame],
    prepare: Callable[..., DataFrame],
    key: str,
    order: Sequence[str],
) -> KeyedSequences:
    """Return all rows of ``prepare(*sources)``, splitting each key about every ``rowsPerSlice`` rows.

    Slice boundaries come from a sample of the sources, which bounds their number. Sampling runs
    before ``prepare``, so few messages are parsed twice. The task count scales with the input
    size to keep the number of rows sorted per task bounded.
    """
    df = prepare(*sources)
    row_count = sum(source.count() for source in sources)
    unsliced = KeyedSequences(
        df, (key,), tuple(order), tasks=estimate_sort_tasks(df.sparkSession, row_count)
    )
    samples = sample_sources(sources, row_count)
    if not samples:
        return unsliced

    # Collect the boundaries to the driver so that retried tasks assign rows to the same slices.
    boundaries = _compute_slice_boundaries(prepare(*samples), key, order).toArrow()
    if boundaries.num_rows == 0:
        return unsliced

    max_boundaries = max(len(key_boundaries) for key_boundaries in boundaries["cuts"])
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    df = df.join(
        F.broadcast(boundaries_df), F.col(key).eqNullSafe(F.col("cut_key")), "left"
    )
    df = _with_slice_number(df, order, max_boundaries).drop("cut_key", "cuts")
    later_slices = boundaries_df.select(
        "cut_key", F.explode(F.sequence(F.lit(1), F.size("cuts")))
    )
    return replace(
        unsliced,
        rows=df,
        sliced=True,
        later_slices=later_slices.toDF(key, SLICE_COLUMN),
    )


def _compute_slice_boundaries(
    sample: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the sorted slice boundaries (``cuts``) for each hot key in the sample."""
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        sample.withColumn("position", position)
        .filter(F.col("position") % SAMPLE_ROWS_PER_SLICE == 0)
        .groupBy(F.col(key).alias("cut_key"))
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("cuts"))
    )


def _with_slice_number(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``slice_no``, the number of ``cuts`` before each row, by binary search in generated code."""
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        is_past_boundary = F.try_element_at("cuts", candidate) < F.struct(*order)
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(is_past_boundary, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    return df
