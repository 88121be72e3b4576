"""Queries on each token's cross-exchange funding and price spreads over time."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carrydesk.operators.grid import Grid
from carrydesk.plans import spreads
from carrydesk.queries import defaults
from carrydesk.sources.store import open_tables


def pair_funding_stability(
    spark: SparkSession, folder: str, grid: Grid = defaults.HOUR_START_GRID
) -> DataFrame:
    """Measure the sign stability of each pair's funding spread; each sign change costs a trade."""
    tables = open_tables(spark, folder)
    return spreads.funding_stability(tables.markets, tables.rates, grid)


def cross_exchange_range_history(
    spark: SparkSession, folder: str, max_age: timedelta = defaults.STALE_AFTER
) -> DataFrame:
    """Return each token's price range across exchanges at every tick."""
    tables = open_tables(spark, folder)
    return spreads.price_range_history(tables.markets, tables.prices, max_age)


def off_market_prices(
    spark: SparkSession,
    folder: str,
    min_markets: int = 3,
    tolerance_pct: Decimal = Decimal(2),
) -> DataFrame:
    """Find outlier ticks far from the token's cross-exchange median price; they distort spreads."""
    tables = open_tables(spark, folder)
    return spreads.find_off_market_ticks(
        tables.markets, tables.prices, min_markets, tolerance_pct
    )
