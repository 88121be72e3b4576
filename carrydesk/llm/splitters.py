"""Key ranges of nearly equal size, found from size-weighted samples with built-in functions only.

A key is a pair of integers (group, member). Ranges are cut between groups where that is enough,
and inside a group where the group itself is too large.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from carrydesk.llm.corpus import constant_array, uniform
from carrydesk.session import checkpoint

LOWEST = -(2**63)
SAMPLES_PER_RANGE = 16
KEY_TYPE = "struct<group: long, member: long>"

Key = tuple[int, int]


def range_key(group: Column, member: Column) -> Column:
    """The key of a row, from two 64-bit integers. A null sorts as the lowest integer."""
    group, member = (F.coalesce(part, F.lit(LOWEST)) for part in (group, member))
    return F.struct(group.alias("group"), member.alias("member"))


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive, non-empty ranges with their `first` and `last` key, `size` and `rows`."""

    ranges: Sequence[Row]

    def index_of(self, key: Column) -> Column:
        """The number of the range that holds `key`."""
        return _find_range_index([one.first for one in self.ranges], key)

    def first_key(self, index: Column) -> Column:
        """The lowest key in range `index`."""
        return F.get(_key_array([one.first for one in self.ranges]), index)

    def groups_with_repeats(self, size: float) -> list[int]:
        """The groups in which several rows share a range's heaviest key, and weigh over `size`."""
        repeated = (
            one.top for one in self.ranges if one.heaviest > size and one.top.rows > 1
        )
        return sorted({key.group for key in repeated})


def balanced_ranges(
    rows: DataFrame, key: Column, size: Column, count: int
) -> KeyRanges:
    """Cut the keys of `rows` into about `count` ranges of equal `size`, which must be positive.

    Keys are sampled in proportion to their size, and the sample's quantiles become splitters. The
    ranges are then measured over all rows, and those over twice their share are sampled and cut
    again. Only a range's heaviest key, which cannot be cut, may take it beyond that.

    Only splitters and totals are collected, so their number follows `count` and not the rows.
    """
    sized = rows.select(key.alias("key"), size.cast("long").alias("size"))
    keys = checkpoint(
        sized.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    ranges = _collect_range_stats(keys, [(LOWEST, LOWEST)])
    share = sum(one.size for one in ranges) / count
    for attempt in itertools.count():
        overfull = [
            i for i, one in enumerate(ranges) if one.size - one.heaviest > 2 * share
        ]
        if not overfull:
            return KeyRanges(ranges)
        starts = [tuple(one.first) for one in ranges]
        placed = keys.withColumn("range", _find_range_index(starts, F.col("key")))
        splitters = _compute_splitters(
            placed.filter(F.col("range").isin(overfull)), share, attempt
        )
        ranges = _collect_range_stats(keys, sorted({*starts, *splitters}))


def _compute_splitters(keys: DataFrame, share: float, seed: int) -> list[Key]:
    """Splitters that cut each range of `keys` into parts whose sampled size is `share`."""
    step = share / SAMPLES_PER_RANGE
    sample = keys.filter(uniform("key", F.lit(seed)) * step < F.col("size"))
    weight = F.greatest("size", F.lit(step))
    along = Window.partitionBy("range").orderBy("key")
    parts = sample.withColumn(
        "part", F.floor((F.sum(weight).over(along) - weight / 2) / share)
    )
    inside_group = F.col("key.group") == F.lag("key.group").over(along)
    cuts = parts.select(
        range_key(F.col("key.group"), F.when(inside_group, F.col("key.member"))).alias(
            "splitter"
        ),
        (F.col("part") > F.lag("part").over(along)).alias("opens_part"),
    )
    splitters = [tuple(row.splitter) for row in cuts.filter("opens_part").collect()]
    # A group that is cut shares no range with another, so its ranges can be told and added up.
    edges = {
        group + side
        for group, member in splitters
        if member > LOWEST
        for side in (0, 1)
    }
    return splitters + [(edge, LOWEST) for edge in edges if edge < -LOWEST]


def _collect_range_stats(keys: DataFrame, starts: Sequence[Key]) -> list[Row]:
    totals = keys.groupBy(_find_range_index(starts, F.col("key")).alias("range")).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("size"),
        F.max("size").alias("heaviest"),
        F.max(F.struct("size", "rows", "key.group")).alias("top"),
        F.sum("rows").alias("rows"),
    )
    return sorted(totals.collect())


def _find_range_index(starts: Sequence[Key], key: Column) -> Column:
    """Binary search for the last of the sorted `starts` that is not above `key`."""
    keys = _key_array(starts)
    strides = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    return F.aggregate(
        constant_array(strides, "int"),
        F.lit(0),
        lambda at, stride: F.when(
            F.get(keys, at + stride) <= key, at + stride
        ).otherwise(at),
    )


def _key_array(keys: Sequence[Key]) -> Column:
    return constant_array(
        [{"group": group, "member": member} for group, member in keys], KEY_TYPE
    )
