"""Exact medians of groups too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.lookup import Lookup
from carrydesk.operators.timeline import Timeline, running_sum


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each key's `median` from a histogram with one `count` row per key and value.

    The built-in `percentile` holds every distinct value of a group in one task's memory. Here a
    cumulative count finds the one or two middle values, which are then averaged. `histogram` is
    read several times, so checkpoint it if it is expensive to compute.
    """
    totals = Lookup.computed(
        histogram.groupBy(*keys).agg(F.sum("count").alias("total")), *keys
    )
    cumulative_df = (
        Timeline.of(histogram, keys, value_col).add(up_to=running_sum("count")).rows
    )
    count_below = F.col("up_to") - F.col("count")
    return (
        totals.join(cumulative_df, like=histogram)
        .filter(F.col("total").between(2 * count_below, 2 * F.col("up_to")))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
