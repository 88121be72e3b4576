"""Estimate the mean reversion speed of each market pair's price spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.exact import to_scaled_integer
from carrydesk.functions.measures import change_pct
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.plans.price_history import hourly_closes
from carrydesk.session import get_shuffle_partitions

_DECIMAL_PLACES = 6


def estimate_spread_reversion(
    markets: DataFrame, prices: DataFrame, max_spread_pct: int, min_samples: int
) -> DataFrame:
    """Fit an AR(1) model to each pair's hourly closing spread by least squares.

    A slope near 0 means that the spread reverts within an hour, and one near 1 that it persists.
    Spreads beyond `max_spread_pct` are excluded as bad quotes. Hourly closes are repartitioned
    once by token, so pairing and fitting need no further shuffle.
    """
    closes = (
        hourly_closes(prices)
        .join(markets.select("market_id", "token_id"), "market_id")
        .repartition(get_shuffle_partitions(prices.sparkSession), "token_id")
    )
    pair_keys = ["token_id", "market1_id", "market2_id"]
    pair_window = Window.partitionBy(*pair_keys).orderBy("hour")
    is_consecutive_hour = F.lag("hour").over(pair_window) == F.col("hour") - 1
    spread = F.col("spread")
    return (
        pairs_within_group(closes, ["token_id", "hour"], "market_id")
        .select(
            "token_id",
            "hour",
            F.col("leg1.market_id").alias("market1_id"),
            F.col("leg2.market_id").alias("market2_id"),
            change_pct(F.col("leg1.close"), F.col("leg2.close")).alias("spread"),
        )
        .withColumn(
            "y",
            F.when(
                F.abs(spread) <= max_spread_pct,
                to_scaled_integer(spread, _DECIMAL_PLACES),
            ),
        )
        .withColumn("x", F.when(is_consecutive_hour, F.lag("y").over(pair_window)))
        .dropna(subset=["x", "y"])
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.regr_slope("y", "x").alias("slope"),
            (F.regr_intercept("y", "x") / 10**_DECIMAL_PLACES).alias("intercept"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .filter((F.col("sample_count") >= min_samples) & F.col("varies"))
        .drop("token_id", "varies")
    )
