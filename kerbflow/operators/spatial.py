"""Grid-based spatial joins on the planar coordinates ``east_m`` and ``north_m``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.hot_keys import SALT_COLUMNS, find_hot_join_keys, salt_join_side

POSITION_COLUMNS = ("east_m", "north_m")

_CELL_COLUMNS = ("east_cell", "north_cell")
# Cells are slightly wider than the radius so that rounding can't put a neighbour two cells away.
_CELL_MARGIN = 1.001
# Clamp extreme coordinates to the outermost cells to avoid overflow.
_MAX_CELL_INDEX = 1e12


def has_position() -> Column:
    """Check that both coordinates are finite. Spark orders NaN above infinity, so NaN fails too."""
    return (F.abs("east_m") < math.inf) & (F.abs("north_m") < math.inf)


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    sites: DataFrame,
    radius_m: float,
    same: Sequence[str],
    sites_per_block: int = 500,
) -> DataFrame:
    """Join rows that match on the ``same`` columns and are at most ``radius_m`` apart.

    Returns the left row as struct ``here``, the right row as struct ``there``, and ``distance_m``.
    Uses an equi-join on adjacent grid cells. For each value of ``same``, each side must have at
    most one row per site in ``sites``. Cells with many sites are salted to spread their work
    across tasks.
    """
    left_cells = _explode_to_adjacent_cells(
        left.withColumn("here", F.struct("*")), radius_m
    )
    right_cells = _with_grid_cell(right.withColumn("there", F.struct("*")), radius_m)
    join_keys = [*same, *_CELL_COLUMNS]
    hot_cells = find_hot_join_keys(
        _explode_to_adjacent_cells(sites, radius_m),
        _with_grid_cell(sites, radius_m),
        _CELL_COLUMNS,
        sites_per_block,
    )
    if not hot_cells.isEmpty():
        left_cells = salt_join_side(
            left_cells, "left", hot_cells, _CELL_COLUMNS, ["here"]
        )
        right_cells = salt_join_side(
            right_cells, "right", hot_cells, _CELL_COLUMNS, ["there"]
        )
        join_keys += SALT_COLUMNS
    dx, dy = (F.col("here")[axis] - F.col("there")[axis] for axis in POSITION_COLUMNS)
    return (
        left_cells.select(*join_keys, "here")
        .join(right_cells.select(*join_keys, "there"), join_keys)
        .select("here", "there", F.sqrt(dx * dx + dy * dy).alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )


def _with_grid_cell(df: DataFrame, radius_m: float) -> DataFrame:
    cell_indices = [_cell_index(axis, radius_m) for axis in POSITION_COLUMNS]
    return df.withColumns(dict(zip(_CELL_COLUMNS, cell_indices, strict=True)))


def _explode_to_adjacent_cells(df: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each row to its own grid cell and the eight adjacent cells."""
    df = _with_grid_cell(df, radius_m)
    for name in _CELL_COLUMNS:
        df = df.withColumn(
            name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))
        )
    return df


def _cell_index(axis: str, radius_m: float) -> Column:
    position = F.col(axis) / (radius_m * _CELL_MARGIN)
    return F.floor(
        F.greatest(F.least(position, F.lit(_MAX_CELL_INDEX)), F.lit(-_MAX_CELL_INDEX))
    )
