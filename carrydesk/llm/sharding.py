"""Size-balanced document sharding using sampled range boundaries, without Python UDFs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from carrydesk.llm.corpus import constant_array, doc_id, unused_column_name
from carrydesk.llm.splitters import balanced_ranges, range_key
from carrydesk.operators.numbering import number_rows
from carrydesk.session import checkpoint, get_shuffle_partitions

RANGES_PER_TASK = 4


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the document's contiguous zero-based index within it.

    Documents are sorted by text hash and then by id, which mixes sources and co-locates duplicate
    texts. They are range-partitioned into many small ranges, and each shard gets consecutive ones.
    Each task numbers the rows of a few ranges, never a whole shard, and texts are shuffled once.

    A shard deviates from its target size by at most `tolerance` of that target, plus one document
    or one unsplit group of duplicate texts. Groups up to `max_group_fraction` of a shard are never
    split; larger ones may continue in the next shard.

    Null and empty texts are treated as equal and count as one byte. Rows with the same id and
    text, including null ids, are adjacent in arbitrary order, and large sets of them are split
    like other duplicates. Otherwise the result is independent of input partitioning. With fewer
    documents than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("shards must be positive, and tolerance above 0 and at most 1")
    num_tasks = get_shuffle_partitions(documents.sparkSession)
    num_ranges = max(math.ceil(2 * num_shards / tolerance), RANGES_PER_TASK * num_tasks)
    member_col = unused_column_name(documents, "member")
    key = range_key(_text_hash(), F.col(member_col))
    keyed_df = documents.withColumn(member_col, doc_id())
    key_ranges = balanced_ranges(keyed_df, key, stored_size(), num_ranges)
    if skewed_groups := key_ranges.groups_with_repeats(
        2 * sum(r.size for r in key_ranges.ranges) / num_ranges
    ):
        keyed_df = _with_distinct_members(keyed_df, member_col, skewed_groups)
        key_ranges = balanced_ranges(keyed_df, key, stored_size(), num_ranges)

    assignments, rows_per_shard = [], Counter()
    for key_range, shard in zip(
        key_ranges.ranges,
        _assign_shards(key_ranges.ranges, num_shards, max_group_fraction),
    ):
        assignments.append({"shard": shard, "first_slot": rows_per_shard[shard]})
        rows_per_shard[shard] += key_range.rows

    range_col = unused_column_name(documents, "range")
    assignment = F.get(
        constant_array(assignments, "struct<shard: int, first_slot: long>"),
        F.col(range_col),
    )
    row_offset = F.row_number().over(Window.partitionBy(range_col).orderBy(key)) - 1
    return (
        keyed_df.withColumn(range_col, key_ranges.index_of(key))
        .withColumns(
            {
                "shard": assignment["shard"],
                "slot": assignment["first_slot"] + row_offset,
            }
        )
        .drop(range_col, member_col)
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _with_distinct_members(
    df: DataFrame, member_col: str, groups: Sequence[int]
) -> DataFrame:
    """Renumber `member_col` in `groups`, preserving order, so duplicate rows can span ranges."""
    is_skewed = _text_hash().isin(groups)
    sort_cols = {"id": F.col(member_col), "copy": F.monotonically_increasing_id()}
    skewed_df = df.filter(is_skewed).select(
        F.struct("*").dropFields(member_col).alias("row"),
        *(expr.alias(name) for name, expr in sort_cols.items()),
    )
    numbered_df = number_rows(checkpoint(skewed_df), list(sort_cols), "number").rows
    return df.filter(~is_skewed).union(numbered_df.select("row.*", "number"))


def _assign_shards(
    ranges: Sequence[Row], num_shards: int, max_group_fraction: float
) -> Iterator[int]:
    """Yield the shard containing each range's byte midpoint, or its group's midpoint if unsplit."""
    total_size = sum(r.size for r in ranges)
    byte_offset = 0
    for cluster in _cluster_ranges_by_group(ranges):
        keep_together = (
            sum(r.size for r in cluster) <= max_group_fraction * total_size / num_shards
        )
        for chunk in [cluster] if keep_together else [[r] for r in cluster]:
            size = sum(r.size for r in chunk)
            yield from [
                (2 * byte_offset + size) * num_shards // (2 * total_size)
            ] * len(chunk)
            byte_offset += size


def _cluster_ranges_by_group(ranges: Sequence[Row]) -> list[list[Row]]:
    clusters: list[list[Row]] = []
    for key_range in ranges:
        if not clusters or clusters[-1][-1].last.group != key_range.first.group:
            clusters.append([])
        clusters[-1].append(key_range)
    return clusters
