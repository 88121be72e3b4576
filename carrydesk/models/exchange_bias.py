"""Estimate each exchange's funding rate bias, controlling for the tokens that it lists.

A market's daily rate is modelled as a token fixed effect plus an exchange bias, fitted by
alternating least squares: token effects from biases, then biases from token effects. Each
iteration is linear in the biases, `bias = excess + mixing @ bias`. The markets are therefore
aggregated once into that linear system, whose size depends only on the number of exchanges, and
the iterations never rescan the markets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.measures import daily_rate
from carrydesk.session import checkpoint
from carrydesk.sources.literals import create_literal_df


def estimate_funding_bias(
    markets: DataFrame, current_rates: DataFrame, iterations: int
) -> DataFrame:
    """Return each exchange's `market_count` and its `bias` after `iterations` updates from zero."""
    token_window = Window.partitionBy("token_id")
    daily = daily_rate(F.col("rate_value"), F.col("funding_interval")).cast("double")
    excess_rates = markets.join(current_rates, "market_id").select(
        "exchange_id",
        (daily - F.avg(daily).over(token_window)).alias("excess"),
        F.collect_list("exchange_id").over(token_window).alias("peers"),
    )
    is_diagonal = F.col("peer") == F.col("exchange_id")
    market_count = F.sum("markets").over(Window.partitionBy("exchange_id"))
    linear_system = checkpoint(
        excess_rates.withColumn("peer", F.explode("peers"))
        .groupBy("exchange_id", "peer")
        .agg(
            F.sum(1 / F.size("peers")).alias("mixing"),
            F.sum(F.when(is_diagonal, F.col("excess")).otherwise(0)).alias("excess"),
            F.count_if(is_diagonal).alias("markets"),
        )
        .withColumns(
            {name: F.col(name) / market_count for name in ("mixing", "excess")}
        )
    )
    counts = linear_system.filter(is_diagonal).select(
        "exchange_id", F.col("markets").alias("market_count")
    )
    return counts.join(_solve_iteratively(linear_system, iterations), "exchange_id")


def _solve_iteratively(linear_system: DataFrame, iterations: int) -> DataFrame:
    """Solve for the biases on the driver, collecting one row per exchange pair sharing a token."""
    entries = linear_system.toArrow()
    exchange_ids, row_idx = np.unique(
        entries["exchange_id"].to_numpy(), return_inverse=True
    )
    peer_idx = np.searchsorted(exchange_ids, entries["peer"].to_numpy())
    excess = entries["excess"].to_numpy()
    mixing = entries["mixing"].to_numpy()
    bias = np.zeros(len(exchange_ids))
    for _ in range(iterations):
        bias = np.bincount(row_idx, weights=excess + mixing * bias[peer_idx])
    rows = zip(exchange_ids.tolist(), bias.tolist())
    return create_literal_df(
        linear_system.sparkSession, rows, "exchange_id bigint, bias double"
    )
