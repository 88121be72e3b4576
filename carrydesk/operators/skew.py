"""Sampling utilities for detecting skewed keys that have too many rows for one task."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carrydesk.session import get_shuffle_partitions, task_rows

# A slice is a task-sized chunk of a table. The slice count is capped and larger tables get larger
# slices, so per-slice and per-hot-key metadata stays bounded and can be broadcast.
SLICES_PER_PARTITION = 4
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 64


class RowSample(NamedTuple):
    """A uniform sample in which `per_slice` rows represent one slice of the table."""

    rows: DataFrame
    per_slice: int


def max_slice_count(spark: SparkSession) -> int:
    """Return the maximum number of slices a table is split into."""
    return min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)


def sample_rows(df: DataFrame, row_count: int | None = None) -> RowSample | None:
    """Sample `df`, or return None if it fits in one slice.

    As in range partitioning, the sample only affects load balancing, never the results.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    rows_per_slice = max(task_rows(spark), total_rows // max_slice_count(spark))
    if total_rows <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return RowSample(
        df.sample(fraction=samples_per_slice / rows_per_slice, seed=0),
        samples_per_slice,
    )
