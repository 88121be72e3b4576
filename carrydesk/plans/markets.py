"""Queries for market labels, current funding rates and latest prices."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import timestamp_literal
from carrydesk.operators.latest import latest_per_key
from carrydesk.operators.lookup import Lookup
from carrydesk.sources.tables import TableSource


def exchange_codes(exchanges: DataFrame) -> DataFrame:
    """Select `exchange_id` and its code, aliased as `exchange`."""
    return exchanges.select("exchange_id", F.col("code").alias("exchange"))


def token_symbols(tokens: DataFrame) -> DataFrame:
    """Select `token_id` and its symbol, aliased as `token`."""
    return tokens.select("token_id", F.col("symbol").alias("token"))


def market_venues(tables: TableSource) -> DataFrame:
    """Return all markets with their `exchange` label."""
    return tables.markets.join(exchange_codes(tables.exchanges), "exchange_id")


def market_labels(tables: TableSource) -> DataFrame:
    """Return all markets with `exchange` and `token` labels, renaming `symbol` to `market_symbol`.

    Markets and tokens grow with the data, so they have no broadcast hint. Spark broadcasts them
    automatically while their files are small and falls back to a shuffle join otherwise.
    """
    labelled = market_venues(tables).join(token_symbols(tables.tokens), "token_id")
    return labelled.withColumnRenamed("symbol", "market_symbol")


def lookup_by_market_id(markets: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of market `columns` for joining to a history that may be skewed by market."""
    return Lookup.of(markets.select("market_id", *columns), "market_id")


def current_rates(rates: DataFrame) -> DataFrame:
    """Return each market's current rate based on `is_current` alone, ignoring effective times."""
    return rates.filter("is_current").select(
        "market_id", "rate_value", "effective_from"
    )


def newest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest tick for each market, regardless of age."""
    ticks = prices.select("market_id", "price", "last_update")
    return latest_per_key(ticks, ["market_id"], "last_update")


def current_prices(tables: TableSource) -> DataFrame:
    """Return the latest prices from the price history, the source used by all reports."""
    return newest_prices(tables.prices)


def quoted_markets(
    markets: DataFrame, active_rates: DataFrame, latest_prices: DataFrame
) -> DataFrame:
    """Join `markets` to their current rate and latest price, dropping those missing either."""
    return markets.join(active_rates, "market_id").join(latest_prices, "market_id")


def labelled_state(tables: TableSource) -> DataFrame:
    """Return the quoted markets with their labels. This is the input to all pair scoring."""
    labels = market_labels(tables)
    return quoted_markets(
        labels, current_rates(tables.open_rates), current_prices(tables)
    )


def compute_coverage(
    labels: DataFrame,
    rates: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    max_age: timedelta,
) -> DataFrame:
    """Report each market's missing or stale scoring inputs and how many markets it can pair with."""
    tick_stats = prices.groupBy("market_id").agg(
        F.count("*").alias("tick_count"), F.max("last_update").alias("last_update")
    )
    has_rate = F.isnotnull("rate_value")
    has_price = F.isnotnull("last_update")
    status = (
        F.when(~has_rate & ~has_price, "no_data")
        .when(~has_rate, "no_rate")
        .when(~has_price, "no_price")
        .when(F.col("last_update") < timestamp_literal(as_of - max_age), "stale")
        .otherwise("ok")
    )
    quoted_flag = (has_rate & has_price).cast("long")
    return (
        labels.join(current_rates(rates), "market_id", "left")
        .join(tick_stats, "market_id", "left")
        .select(
            "market_id",
            "exchange",
            "token",
            F.zeroifnull("tick_count").alias("tick_count"),
            "last_update",
            status.alias("status"),
            (
                F.sum(quoted_flag).over(Window.partitionBy("token_id")) - quoted_flag
            ).alias("partner_count"),
        )
    )
