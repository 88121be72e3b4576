"""Connect all 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each hash table is defined by a bit mask, and a bucket holds the fingerprints with equal masked
bits. At least one mask excludes any set of up to `radius` differing bits, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.corpus import constant_array
from carrydesk.operators.lookup import Lookup
from carrydesk.session import checkpoint

BITS = 64
MAX_RADIUS = 7
BUCKET_LIMIT = 4096


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending `base_mask`, such that one excludes any `radius` free bits.

    Each free bit gets a non-zero vector over GF(2) of dimension `radius + 1`. Each non-zero vector
    v defines a mask of the bits whose vectors have an odd dot product with v. The vectors of
    `radius` bits cannot span the space, so some v is orthogonal to them all. A mask selects about
    half of the free bits; odd-weight vectors are assigned first so that this also holds when few
    bits are free.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    assignments = list(zip(free_bits, cycle(vectors)))
    masks = set()
    for v in vectors:
        selected_bits = (
            bit for bit, vector in assignments if (vector & v).bit_count() % 2
        )
        masks.add(
            base_mask
            | sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in selected_bits)
        )
    return sorted(masks)


def mask_count(radius: int) -> int:
    """Return the number of initial masks, and therefore of initial rows per fingerprint."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be 0 to {MAX_RADIUS}")
    return len(covering_masks(radius))


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (a, b) connecting the distinct `fingerprint`s as all pairs within `radius` do.

    Each bucket yields a spanning forest of its near pairs, so it has fewer edges than members. A
    bucket with more than `bucket_limit` members is not compared directly but split with new
    covering masks over its free bits. This loses no pairs and terminates within a few levels,
    because a bucket with f free bits holds at most 2^f fingerprints.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_limit at least 2^radius"
        )
    members = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    masks, levels = [0], []
    while True:
        entries = _expand_by_masks(members, masks, radius).withColumn(
            "bucket", _bucket_key()
        )
        bucket_sizes = entries.groupBy("mask", "bucket").count()
        oversized_keys = bucket_sizes.filter(F.col("count") > bucket_limit).drop(
            "count"
        )
        oversized = Lookup.computed(oversized_keys, "mask", "bucket")
        if not oversized.row_count:
            levels.append(entries)
            break
        levels.append(oversized.join(entries, "left_anti"))
        members = checkpoint(
            oversized.join(entries, "left_semi").drop("bucket").distinct()
        )
        # The collect is bounded: fewer than 2^(radius + 1) masks per mask of the previous level.
        masks = [row.mask for row in oversized.rows.select("mask").distinct().collect()]
    return (
        reduce(DataFrame.unionByName, levels)
        .select("mask", "fingerprint")
        .repartition(_bucket_key(), "mask")
        .sortWithinPartitions(_bucket_key(), "mask")
        .mapInArrow(partial(_link_buckets, radius=radius), "a long, b long")
    )


def _bucket_key() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("mask"))


def _expand_by_masks(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each member into one row per covering mask that extends its current mask."""
    child_masks = constant_array(
        [covering_masks(radius, mask) for mask in masks], "array<long>"
    )
    mask_index = F.array_position(constant_array(masks, "long"), F.col("mask")).cast(
        "int"
    )
    return members.select(
        F.explode(F.element_at(child_masks, mask_index)).alias("mask"), "fingerprint"
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from entries sorted by bucket, carrying a batch's last bucket into the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        buckets = _bucket_numbers(entries)
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_forest_edges(
            entries[1, :last_bucket_start], buckets[:last_bucket_start], radius
        )
        pending = entries[:, last_bucket_start:]
    yield _spanning_forest_edges(
        pending[1], np.zeros(pending.shape[1], np.int64), radius
    )


def _bucket_numbers(entries: np.ndarray) -> np.ndarray:
    masks, keys = entries[0], entries[0] & entries[1]
    return np.cumsum(np.r_[False, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])])


def _spanning_forest_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and connect each node to its union-find root."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = np.ascontiguousarray(fingerprints).view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    active, offset = np.arange(len(buckets)), 1
    while len(active := active[active + offset < bucket_ends[active]]):
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
        ]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return every node's root, the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
