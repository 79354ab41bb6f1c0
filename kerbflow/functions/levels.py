"""Occupancy thresholds that classify a zone or car park as full or available."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_THRESHOLD_PERCENT = 90
AVAILABLE_THRESHOLD_PERCENT = 70


def _compare_occupancy(occupied_col: str, capacity_col: str, percent: int) -> Column:
    return (
        F.col(occupied_col).cast("bigint") * 100
        - F.col(capacity_col).cast("bigint") * percent
    )


def is_full(occupied_col: str, capacity_col: str) -> Column:
    """Return whether occupancy is at least 90%, using integer arithmetic to avoid rounding."""
    return _compare_occupancy(occupied_col, capacity_col, FULL_THRESHOLD_PERCENT) >= 0


def has_availability(occupied_col: str, capacity_col: str) -> Column:
    """Return whether occupancy is at most 70%."""
    return (
        _compare_occupancy(occupied_col, capacity_col, AVAILABLE_THRESHOLD_PERCENT) <= 0
    )
