"""Statistical helpers that are robust to outliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to `[-limit, limit]`, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three non-null values."""
    return F.greatest(F.least(first, second), F.least(F.greatest(first, second), third))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array: its middle value, or the mean of the middle two."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
