"""Assign consecutive global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.session import checkpoint, task_rows

MAX_ID = 2**63 - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame that is cheap to re-read, and its row count."""

    rows: DataFrame
    row_count: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    row_count: int | None = None,
) -> NumberedRows:
    """Add row numbers starting at `after + 1`, sorted by `order_by`, which must have no ties.

    The rows are sorted globally, and each partition is offset by the row counts of the preceding
    partitions. The numbers are therefore independent of the input's partitioning and order.

    Passing the `row_count` of a checkpointed DataFrame does not affect the result, but skips
    sampling and counting if the rows fit in one partition.
    """
    if row_count is not None and row_count <= task_rows(df.sparkSession):
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        indexed_df = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    else:
        indexed_df, row_count = _with_global_index(df, order_by, output_col)
    if after + row_count > MAX_ID:
        raise OverflowError(
            f"{row_count} more values of {output_col} do not fit after {after}"
        )
    return NumberedRows(
        indexed_df.withColumn(output_col, F.col(output_col) + after + 1), row_count
    )


def _with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add a zero-based global row index as `output_col`."""
    index_cols = {
        "_partition": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint(df.orderBy(*order_by).withColumns(index_cols))
    partition_stats = (
        indexed_df.groupBy("_partition").agg(F.min(output_col), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition for partition, _, _ in partition_stats), default=0) + 1
    )
    row_count = 0
    for partition, min_id, size in sorted(partition_stats):
        offsets[partition] = row_count - min_id
        row_count += size
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_partition"
    )
    return NumberedRows(
        indexed_df.withColumn(output_col, F.col(output_col) + offset).drop(
            "_partition"
        ),
        row_count,
    )
