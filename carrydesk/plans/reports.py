"""Standard reports on markets, rates, prices, market pairs and archived opportunities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.exact import quotient_digits
from carrydesk.functions.measures import change_pct, funding_spread
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.plans.markets import quoted_markets
from carrydesk.plans.scoring import build_long_short_pairs, with_profit_metrics

# A pair is reported only if its absolute funding spread (a fraction) exceeds this threshold.
MIN_FUNDING_SPREAD = Decimal("0.00005")


def catalog_report(labels: DataFrame) -> DataFrame:
    """Return all markets, sorted by token and exchange."""
    markets = labels.select("exchange", "token", "market_symbol", "funding_interval")
    return markets.orderBy("token", "exchange")


def rate_report(labels: DataFrame, current_rates: DataFrame) -> DataFrame:
    """Return the current funding rates, sorted by token and then by rate descending."""
    return (
        labels.join(current_rates, "market_id")
        .select("exchange", "token", "market_symbol", "rate_value", "effective_from")
        .orderBy("token", F.desc("rate_value"), "exchange")
    )


def price_report(labels: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Return the latest prices, sorted by token and exchange."""
    return (
        labels.join(latest_prices, "market_id")
        .select("exchange", "token", "price", "last_update")
        .orderBy("token", "exchange")
    )


def funding_spread_report(
    labels: DataFrame,
    current_rates: DataFrame,
    min_spread: Decimal = MIN_FUNDING_SPREAD,
) -> DataFrame:
    """Return pairs whose rates differ by more than `min_spread`, highest signed spread first.

    The long leg is the market with the lower ID, so a negative spread means that the trade
    direction should be reversed.
    """
    legs = labels.join(current_rates, "market_id").select(
        "token", "market_id", "exchange", "rate_value"
    )
    return (
        pairs_within_group(legs, ["token"], "market_id")
        .select(
            "token",
            F.col("leg1.exchange").alias("long_exchange"),
            F.col("leg2.exchange").alias("short_exchange"),
            F.col("leg1.rate_value").alias("long_funding_rate"),
            F.col("leg2.rate_value").alias("short_funding_rate"),
        )
        .withColumn(
            "funding_spread",
            funding_spread(F.col("long_funding_rate"), F.col("short_funding_rate")),
        )
        .filter(F.abs("funding_spread") > min_spread)
        .orderBy(F.desc("funding_spread"), "token", "long_exchange", "short_exchange")
    )


def price_spread_report(labels: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Return same-token price pairs, widest unrounded spread first. Leg 1 has the lower ID."""
    legs = labels.join(latest_prices, "market_id").select(
        "token", "market_id", "exchange", "price"
    )
    price1, price2 = F.col("price1"), F.col("price2")
    spread_digits = quotient_digits(F.abs(price2 - price1), price1)
    sort_keys = {f"gap{index}": digits for index, digits in enumerate(spread_digits)}
    return (
        pairs_within_group(legs, ["token"], "market_id")
        .select(
            "token",
            F.col("leg1.exchange").alias("exchange1"),
            F.col("leg2.exchange").alias("exchange2"),
            F.col("leg1.price").alias("price1"),
            F.col("leg2.price").alias("price2"),
        )
        .withColumns(sort_keys)
        .orderBy(*map(F.desc, sort_keys), "token", "exchange1", "exchange2")
        .drop(*sort_keys)
        .withColumn("price_spread_pct", change_pct(price1, price2))
    )


def ranking_report(market_state: DataFrame) -> DataFrame:
    """Rank all long/short pairs by expected profit, including unprofitable ones."""
    return (
        with_profit_metrics(
            build_long_short_pairs(market_state, ["token"], carried=["exchange"])
        )
        .select(
            "token",
            F.col("leg1.exchange").alias("market1_exchange"),
            F.col("leg2.exchange").alias("market2_exchange"),
            "funding_rate1",
            "funding_rate2",
            "price1",
            "price2",
            "funding_spread",
            "price_spread_pct",
            "expected_profit_pct",
        )
        .orderBy(
            F.desc("expected_profit_pct"),
            "token",
            "market1_exchange",
            "market2_exchange",
        )
    )


def standard_reports(
    labels: DataFrame, current_rates: DataFrame, latest_prices: DataFrame
) -> dict[str, DataFrame]:
    """Return the six reports on the current market state, keyed by report name."""
    return {
        "market_catalog": catalog_report(labels),
        "current_funding_rates": rate_report(labels, current_rates),
        "latest_prices": price_report(labels, latest_prices),
        "funding_spread_pairs": funding_spread_report(labels, current_rates),
        "price_spread_pairs": price_spread_report(labels, latest_prices),
        "ranked_opportunities": ranking_report(
            quoted_markets(labels, current_rates, latest_prices)
        ),
    }


def with_leg_labels(
    opportunities: DataFrame, labels: DataFrame, token: str = "token"
) -> DataFrame:
    """Add each leg's exchange and the `token` column of leg 1, even if leg 2's token differs."""
    long_leg = labels.select(
        F.col("market_id").alias("market1_id"),
        F.col("exchange").alias("market1_exchange"),
        token,
    )
    short_leg = labels.select(
        F.col("market_id").alias("market2_id"),
        F.col("exchange").alias("market2_exchange"),
    )
    return opportunities.join(long_leg, "market1_id").join(short_leg, "market2_id")


def archive_report(opportunities: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the stored opportunities from all runs with their labels, most profitable first."""
    return (
        with_leg_labels(opportunities, labels)
        .select(
            "arbitrage_id",
            "token",
            "market1_exchange",
            "market2_exchange",
            "funding_spread",
            "price_spread_pct",
            "expected_profit_pct",
            "calculated_at",
        )
        .orderBy(F.desc("expected_profit_pct"), "arbitrage_id")
    )
