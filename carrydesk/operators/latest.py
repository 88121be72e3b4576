"""Deduplicate to one row per key, chosen by an ordering column.

These use aggregations rather than ranking windows: each task partially aggregates its own rows
and nothing is sorted, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the highest `order_col`. Tied rows must be exact duplicates."""
    return _select_per_key(df, keys, order_col, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the lowest `order_col`. Tied rows must be exact duplicates."""
    return _select_per_key(df, keys, order_col, F.min_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
