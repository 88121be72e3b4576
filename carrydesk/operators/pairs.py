"""Generate row pairs within small groups whose size is bounded by a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return each pair of rows in a group that differ in `order_col`, as structs `leg1` and `leg2`.

    `leg1` is the row with the lower value. Unlike a self-join, this reads and shuffles `df`
    once and never generates the reversed pairs.

    A group must hold at most one row per exchange, as a token's markets do at any point in time.
    This bounds the group size regardless of table size; never pass ticks or versions that have not
    been deduplicated to one row per market and group.
    """
    value_cols = [
        name for name in df.columns if name != order_col and name not in group_cols
    ]
    members = F.sort_array(F.collect_list(F.struct(order_col, *value_cols)))
    later_members = F.slice("members", F.col("position") + 2, F.size("members"))
    return (
        df.groupBy(*group_cols)
        .agg(members.alias("members"))
        .select(
            *group_cols, "members", F.posexplode("members").alias("position", "leg1")
        )
        .select(*group_cols, "leg1", F.explode(later_members).alias("leg2"))
        .filter(F.col("leg1")[order_col] < F.col("leg2")[order_col])
    )
