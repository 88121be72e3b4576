"""Exponential smoothing expressed as a running sum, to avoid iterating over each key's rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import floor_divide
from carrydesk.operators.timeline import Timeline, running_sum

# Approximate decay factor across one block. Its inverse fits in a double; its square underflows.
BLOCK_DECAY = 1e-200


def smooth_exponentially(
    df: DataFrame, key: str, order_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add a `smoothed` column: each key's first value, then `alpha * value + (1 - alpha) * previous`.

    With `decay = 1 - alpha`, row n equals `decay^n * sum(alpha * value_i / decay^i)`. The sum
    restarts in fixed-size blocks, which prevents overflow and spreads a large key across tasks.
    Each block is seeded with the final value of the previous block, which is that block's own
    contribution plus its decayed seed. A value decayed across two blocks underflows to zero, so
    only the two preceding blocks matter and no sequential pass over the blocks is needed.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(math.log(BLOCK_DECAY, decay))

    numbered_df = (
        Timeline.of(df, [key], order_col).add(_count=running_sum(F.lit(1))).rows
    )
    index = F.col("_count") - 1
    row_weight = F.when(index == 0, 1.0).otherwise(alpha)
    terms_df = numbered_df.select(
        *df.columns,
        floor_divide(index, block_size).alias("_block"),
        (index % block_size).alias("_offset"),
        (row_weight * F.col(value_col) * F.pow(decay, -(index % block_size))).alias(
            "_term"
        ),
    )
    seeds_df = (
        terms_df.groupBy(key, "_block")
        .agg(F.sum("_term").alias("_term"), F.count("*").alias("_count"))
        .filter(F.col("_count") == block_size)
        .withColumn("_ahead", F.explode(F.lit([1, 2])))
        .select(
            key,
            (F.col("_block") + F.col("_ahead")).alias("_block"),
            (
                F.col("_term")
                * decay**block_size
                * F.pow(decay**block_size, F.col("_ahead") - 1)
            ).alias("_term"),
        )
    )
    running_window = Window.partitionBy(key, "_block").orderBy(
        F.asc_nulls_first("_offset")
    )
    return (
        terms_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(
            "smoothed", F.sum("_term").over(running_window) * F.pow(decay, "_offset")
        )
        .dropna(subset="_offset")
        .drop("_block", "_offset", "_term")
    )
