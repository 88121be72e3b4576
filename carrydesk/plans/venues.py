"""Exchange-level analytics: listing overlap, outages, quote activity and lead-lag relationships."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import (
    HOUR,
    duration_micros,
    micros_between,
    period_number,
)
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.operators.timeline import Timeline, previous
from carrydesk.plans.archive import QUANTILE_ACCURACY, QUANTILE_LEVELS
from carrydesk.plans.markets import lookup_by_market_id
from carrydesk.plans.price_history import hourly_closes
from carrydesk.session import checkpoint

# 2^14 HyperLogLog registers give a distinct-count standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14
TRAILING_HOURS = 24


def listing_overlap(exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """For each pair of exchanges, count the tokens listed on both and on only one of them."""
    pair_keys = {
        "first": F.col("leg1.exchange_id"),
        "second": F.col("leg2.exchange_id"),
    }
    shared_listings = (
        pairs_within_group(
            markets.select("token_id", "exchange_id"), ["token_id"], "exchange_id"
        )
        .withColumns(pair_keys)
        .groupBy(*pair_keys)
        .count()
    )
    listing_counts = (
        exchanges.select("exchange_id", "code")
        .join(markets.groupBy("exchange_id").count(), "exchange_id", "left")
        .fillna(0, "count")
    )
    shared_count = F.zeroifnull("count")
    only1 = F.col("leg1.count") - shared_count
    only2 = F.col("leg2.count") - shared_count
    return (
        pairs_within_group(listing_counts, [], "exchange_id")
        .withColumns(pair_keys)
        .join(shared_listings, list(pair_keys), "left")
        .select(
            F.col("leg1.code").alias("exchange1"),
            F.col("leg2.code").alias("exchange2"),
            shared_count.alias("shared_count"),
            only1.alias("only1_count"),
            only2.alias("only2_count"),
            F.try_divide(shared_count, shared_count + only1 + only2).alias(
                "overlap_share"
            ),
        )
    )


def detect_outages(
    prices: DataFrame, venues: DataFrame, min_gap: timedelta
) -> DataFrame:
    """Find gaps longer than `min_gap` between consecutive ticks of an exchange.

    Such a gap cannot fit inside a time bucket of length `min_gap`, so only the first and last
    tick of each bucket need to be sorted.
    """
    time_bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    ticks = prices.select(
        "market_id",
        period_number("last_update", min_gap).alias("period"),
        F.col("last_update").alias("first"),
        F.col("last_update").alias("last"),
    )
    gap_start = F.lag("last").over(Window.partitionBy("exchange").orderBy("period"))
    return (
        ticks.groupBy("market_id", "period")
        .agg(*time_bounds)
        .join(venues, "market_id")
        .groupBy("exchange", "period")
        .agg(*time_bounds)
        .select(
            "exchange",
            gap_start.alias("silent_from"),
            F.col("first").alias("silent_to"),
        )
        .withColumn("silent_micros", micros_between("silent_from", "silent_to"))
        .filter(F.col("silent_micros") > duration_micros(min_gap))
    )


def lead_lag(prices: DataFrame, venues: DataFrame) -> DataFrame:
    """Measure how often a token's price direction on one exchange repeats on another next hour."""
    market_window = Window.partitionBy("market_id").orderBy("hour")
    prev_close = F.when(
        F.lag("hour").over(market_window) == F.col("hour") - 1,
        F.lag("close").over(market_window),
    )
    moves = (
        hourly_closes(prices)
        .withColumn("before", prev_close)
        .filter(F.col("close") != F.col("before"))
        .join(venues, "market_id")
        .select(
            "token_id",
            "hour",
            "exchange",
            (F.col("close") > F.col("before")).alias("is_up"),
        )
    )
    # Emit each move twice: as a leader in its own hour and as a follower in the previous hour.
    lagged_moves = moves.withColumn("lag", F.explode(F.lit([0, 1])))
    lagged_moves = lagged_moves.withColumn("hour", F.col("hour") - F.col("lag"))
    return (
        pairs_within_group(lagged_moves, ["token_id", "hour"], "lag")
        .filter(F.col("leg1.exchange") != F.col("leg2.exchange"))
        .groupBy(
            F.col("leg1.exchange").alias("leader_exchange"),
            F.col("leg2.exchange").alias("follower_exchange"),
        )
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(F.col("leg1.is_up") == F.col("leg2.is_up")).alias("agree_count"),
        )
        .withColumn("agree_share", F.col("agree_count") / F.col("case_count"))
    )


def quote_gap_quantiles(prices: DataFrame, venues: DataFrame) -> DataFrame:
    """Estimate per-exchange quantiles of the time between a market's consecutive ticks."""
    gaps = (
        Timeline.of(
            prices.select("market_id", "last_update"), ["market_id"], "last_update"
        )
        .add(before=previous("last_update"))
        .rows.select("market_id", micros_between("before", "last_update").alias("gap"))
        .dropna()
    )
    estimates = F.percentile_approx(
        "gap", list(QUANTILE_LEVELS.values()), QUANTILE_ACCURACY
    )
    # Clamp to the observed range: the sketch uses doubles, which lose precision on very large gaps.
    quantiles = [
        F.least(F.greatest(estimates[index], F.min("gap")), F.max("gap")).alias(
            f"{name}_micros"
        )
        for index, name in enumerate(QUANTILE_LEVELS)
    ]
    by_exchange = (
        lookup_by_market_id(venues, "exchange")
        .join(gaps, like=prices)
        .groupBy("exchange")
    )
    return by_exchange.agg(F.count("*").alias("gap_count"), *quantiles)


def active_markets(prices: DataFrame, venues: DataFrame) -> DataFrame:
    """Estimate the distinct markets quoted per exchange in each hour and the trailing 24 hours.

    The trailing count merges the hourly HyperLogLog sketches, so the ticks are scanned only once.
    """
    trailing_window = (
        Window.partitionBy("exchange")
        .orderBy("hour")
        .rangeBetween(1 - TRAILING_HOURS, 0)
    )
    return (
        prices.groupBy("market_id", period_number("last_update", HOUR).alias("hour"))
        .count()
        .join(venues, "market_id")
        .groupBy("exchange", "hour")
        .agg(
            F.sum("count").alias("tick_count"),
            F.hll_sketch_agg("market_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "exchange",
            F.timestamp_micros(F.col("hour") * duration_micros(HOUR)).alias(
                "hour_start"
            ),
            "tick_count",
            F.hll_sketch_estimate("sketch").alias("markets_1h"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ).alias("markets_24h"),
        )
    )


def busiest_markets(
    prices: DataFrame, venues: DataFrame, min_percent: int
) -> DataFrame:
    """Return the markets that account for at least `min_percent` of their exchange's ticks.

    Ticks have no exchange column, so the exchange totals already require an exact count per
    market. A frequency sketch would therefore save no work.
    """
    market_counts = prices.groupBy("market_id").count()
    counts = checkpoint(
        market_counts.join(venues.select("market_id", "exchange"), "market_id")
    )
    exchange_totals = counts.groupBy("exchange").agg(
        F.sum("count").alias("exchange_ticks")
    )
    return (
        Lookup.of(exchange_totals, "exchange")
        .join(counts)
        .filter(F.col("count") * 100 >= F.col("exchange_ticks") * min_percent)
        .select(
            "market_id",
            "exchange",
            "exchange_ticks",
            F.col("count").alias("estimated_ticks"),
        )
    )
