"""Exchange-level comparison queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from carrydesk.functions.clock import HOUR
from carrydesk.plans import venues
from carrydesk.plans.markets import market_venues
from carrydesk.sources.store import open_tables


def exchange_listing_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens shared by each exchange pair, which bounds their arbitrage pairs."""
    tables = open_tables(spark, folder)
    return venues.listing_overlap(tables.exchanges, tables.markets)


def exchange_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each exchange follows another's price direction with a one-hour lag."""
    tables = open_tables(spark, folder)
    return venues.lead_lag(tables.prices, market_venues(tables))


def exchange_outages(
    spark: SparkSession, folder: str, min_gap: timedelta = HOUR
) -> DataFrame:
    """Find intervals longer than `min_gap` with no ticks from any of an exchange's markets."""
    tables = open_tables(spark, folder)
    return venues.detect_outages(tables.prices, market_venues(tables), min_gap)


def approx_quote_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the typical and worst-case gaps between a market's ticks, per exchange."""
    tables = open_tables(spark, folder)
    return venues.quote_gap_quantiles(tables.prices, market_venues(tables))


def approx_active_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each exchange's distinct quoted markets per hour and over the trailing 24 hours."""
    tables = open_tables(spark, folder)
    return venues.active_markets(tables.prices, market_venues(tables))


def approx_busiest_markets(
    spark: SparkSession, folder: str, min_percent: int = 1
) -> DataFrame:
    """Estimate which markets account for at least `min_percent` of their exchange's ticks."""
    tables = open_tables(spark, folder)
    return venues.busiest_markets(tables.prices, market_venues(tables), min_percent)
