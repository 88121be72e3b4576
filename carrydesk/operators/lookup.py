"""Skew-aware joins from a large fact table to a lookup table with few rows per key.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle and
nothing downstream relies on its partitioning, and never in a stateful stream. Use `Lookup` for
joins that cannot rely on that optimisation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.operators.skew import sample_rows, max_slice_count
from carrydesk.session import (
    get_broadcast_threshold,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    task_rows,
)

# Lookup rows hold a few numbers and labels of at most ten characters.
ESTIMATED_ROW_BYTES = 100

# The Bloom filter is stored as 64-bit words, each of which takes this many bytes in a broadcast.
BLOOM_WORD_BYTES = 32
BLOOM_KEYS_PER_WORD = 2
MIN_BLOOM_WORDS = 1024


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return how many narrow rows fit the broadcast threshold; negative if broadcasts are off."""
    return get_broadcast_threshold(spark) // ESTIMATED_ROW_BYTES


class FactTableHint(Enum):
    """Hint about the fact table's cardinality. Affects only hot key detection, not results.

    Attributes:
        ANY: Count the facts, then sample them unless there are too few to split.
        MANY: Sample without counting, which saves a pass over a history or a feed.
        ONE_PER_KEY: No key can be hot, so the facts are read only for the join itself.
    """

    ANY = auto()
    MANY = auto()
    ONE_PER_KEY = auto()


@dataclass(frozen=True)
class Lookup:
    """A lookup table of at most `row_count` narrow `rows`, with one or a few per join key `on`."""

    rows: DataFrame
    on: Sequence[str]
    row_count: int
    expects: FactTableHint = FactTableHint.ANY

    @classmethod
    def of(
        cls, df: DataFrame, *on: str, expects: FactTableHint = FactTableHint.ANY
    ) -> Lookup:
        """Create a lookup from a DataFrame that is cheap to re-read, such as a table scan."""
        return cls(df, on, df.count(), expects)

    @classmethod
    def computed(
        cls, df: DataFrame, *on: str, expects: FactTableHint = FactTableHint.ANY
    ) -> Lookup:
        """Create a lookup from an expensive DataFrame, checkpointing it to avoid recomputation."""
        checkpointed_df, (row_count,) = checkpoint_with_metrics(df, F.count("*"))
        return cls(checkpointed_df, on, row_count, expects)

    @property
    def is_small(self) -> bool:
        """Whether the lookup table fits within the session's broadcast threshold."""
        return self.row_count <= max_broadcast_rows(self.rows.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Perform a skew-aware `facts.join(rows, on, how)` for an inner or any left join.

        A small lookup table is broadcast. Otherwise each hot key is salted across all shuffle
        partitions, and its lookup row is replicated to each. Detecting hot keys rescans `facts`,
        unless a cheaper DataFrame with the same keys is passed as `like`.

        If each partition of the lookup table is small enough, a shuffle hash join is used, so
        tasks do not have to buffer and sort their facts.
        """
        on = self._keys_in(facts)
        if self.is_small:
            return facts.join(F.broadcast(self.rows), on, how)
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        use_hash_join = self.row_count <= num_partitions * max_broadcast_rows(
            facts.sparkSession
        )
        num_salts = F.lit(num_partitions)
        sides, keys_df = [facts, self.rows], (facts if like is None else like).select(
            *on
        )
        if facts.isStreaming:
            # A stream cannot be sampled, so treat every key as hot and salt it across all partitions.
            sides, use_hash_join = [
                side.withColumn("_salts", num_salts) for side in sides
            ], False
        elif (hot_keys := _find_hot_keys(keys_df, self.expects)) is not None:
            hot_keys = F.broadcast(hot_keys.withColumn("_salts", num_salts))
            sides = [
                _with_key_hash(side, on).join(hot_keys, "_key", "left")
                for side in sides
            ]
        else:
            return facts.join(
                _with_shuffle_hash_hint(self.rows, use_hash_join), on, how
            )
        return _salted_join(
            *(side.fillna(1, "_salts") for side in sides), on, how, use_hash_join
        )

    def sieve(self, facts: DataFrame, flag_col: str) -> DataFrame:
        """Add a Bloom filter flag that is true for all matching facts and a few false positives.

        The facts are not shuffled, so unmatched rows can be pruned before a join. The filter's size
        is capped by the broadcast threshold; keys beyond its capacity raise the false positive rate.
        """
        on = self._keys_in(facts)
        max_words = get_broadcast_threshold(facts.sparkSession) // BLOOM_WORD_BYTES
        word_idx, mask = _bloom_word_and_mask(
            on,
            max(min(self.row_count // BLOOM_KEYS_PER_WORD, max_words), MIN_BLOOM_WORDS),
        )
        bloom_filter = self.rows.groupBy(word_idx.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined_df = facts.join(
            F.broadcast(bloom_filter), word_idx == F.col("_word"), "left"
        )
        might_match = mask.bitwiseAND(F.col("_bits")).eqNullSafe(mask)
        return joined_df.withColumn(flag_col, might_match).drop("_word", "_bits")

    def sifted(self, facts: DataFrame) -> DataFrame:
        """Drop most unmatched facts with a Bloom filter, unless the lookup can be broadcast."""
        if self.is_small:
            return facts
        return self.sieve(facts, "_passes").filter("_passes").drop("_passes")

    def _keys_in(self, facts: DataFrame) -> list[str]:
        on = list(self.on)
        if any(
            facts.schema[name].dataType != self.rows.schema[name].dataType
            for name in on
        ):
            raise TypeError(
                f"{on} must have the same types on both sides, to hash alike"
            )
        return on


def _bloom_word_and_mask(on: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Derive a key's word index and three-bit mask from separate parts of its hash."""
    key_hash = F.xxhash64(*on)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 18) % num_words, a.bitwiseOR(b).bitwiseOR(c)


def _with_shuffle_hash_hint(df: DataFrame, use_hash_join: bool) -> DataFrame:
    return df.hint("shuffle_hash") if use_hash_join else df


def _salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    use_hash_join: bool,
) -> DataFrame:
    """Join with each key spread over `_salts` salt values. Identical facts can get different salts."""
    facts = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), "_salts"))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return facts.join(
        _with_shuffle_hash_hint(lookup_df, use_hash_join), [*on, "_salt"], how
    ).drop("_key", "_salt", "_salts")


def _with_key_hash(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add the join key's hash as `_key`, a fixed-size identifier that also covers null keys."""
    return df.withColumn("_key", F.xxhash64(*on))


def _find_hot_keys(keys_df: DataFrame, expects: FactTableHint) -> DataFrame | None:
    spark = keys_df.sparkSession
    # Without a row count, use the sampling rate of the smallest table that is worth splitting.
    assumed_count = task_rows(spark) + 1 if expects is FactTableHint.MANY else None
    if (
        expects is FactTableHint.ONE_PER_KEY
        or (sample := sample_rows(keys_df, assumed_count)) is None
    ):
        return None
    sampled_keys = _with_key_hash(sample.rows, keys_df.columns)
    exceeds_slice = F.col("count") > sample.per_slice
    if assumed_count is None:
        hot_keys = (
            sampled_keys.groupBy("_key")
            .count()
            .filter(exceeds_slice)
            .select("_key")
            .toArrow()
        )
    else:
        # Slice size scales with table size, which is estimated from the rollup's null-key total row.
        counts = sampled_keys.rollup("_key").count().filter(exceeds_slice)
        max_slices = max_slice_count(spark)
        top_counts = counts.orderBy(F.desc("count")).limit(max_slices + 1).toArrow()
        threshold = (pc.max(top_counts["count"]).as_py() or 0) // max_slices
        hot_keys = (
            top_counts.drop_null()
            .filter(pc.field("count") > threshold)
            .select(["_key"])
        )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
