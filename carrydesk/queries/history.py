"""Per-market time series and point-in-time queries."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from carrydesk.functions.clock import HOUR
from carrydesk.operators.grid import Grid
from carrydesk.operators.smoothing import smooth_exponentially
from carrydesk.plans import as_of, price_history, rate_history
from carrydesk.plans.backtest import simulate_carry_trades
from carrydesk.plans.market_history import best_pair_market_ids, get_market_history
from carrydesk.plans.markets import market_labels
from carrydesk.queries import defaults
from carrydesk.queries.workspace import deep_clone_store
from carrydesk.sources.catalog import PRICES, RATES
from carrydesk.sources.store import open_tables
from carrydesk.sources.tables import Export


def market_state_as_of(
    spark: SparkSession, folder: str, as_of_time: datetime = defaults.AS_OF_TIME
) -> DataFrame:
    """Return each market's rate and price at `as_of_time`, ignoring later data."""
    tables = open_tables(spark, folder)
    return as_of.get_state_as_of(
        market_labels(tables), tables.rates, tables.prices, as_of_time
    )


def prices_with_rate_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each price tick to the funding rate in effect at its timestamp."""
    tables = open_tables(spark, folder)
    return as_of.join_rates_as_of(tables.prices, tables.rates)


def realized_pair_returns(
    spark: SparkSession, folder: str, grid: Grid = defaults.PAST_REFRESHES
) -> DataFrame:
    """Backtest each historical opportunity, comparing expected profit with realized return."""
    tables = open_tables(spark, folder)
    return as_of.realized_returns(tables.markets, tables.rates, tables.prices, grid)


def backtest_carry_strategy(
    spark: SparkSession, folder: str, grid: Grid = defaults.PAST_REFRESHES
) -> DataFrame:
    """Simulate holding each token's best pair until its spread closes; return per-trade P&L."""
    tables = open_tables(spark, folder)
    return simulate_carry_trades(tables.markets, tables.rates, tables.prices, grid)


def market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rate and price tables, then look up the history of each run's best pair."""
    export = Export(spark, folder)
    return get_market_history(
        deep_clone_store(export, RATES, PRICES),
        best_pair_market_ids(export.opportunities),
    )


def hourly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate price ticks into OHLC bars per market and UTC hour."""
    return price_history.bars(open_tables(spark, folder).prices, HOUR, "hour_start")


def hourly_price_grid(
    spark: SparkSession,
    folder: str,
    grid: Grid = defaults.HOURLY_GRID,
    max_age: timedelta = defaults.STALE_AFTER,
) -> DataFrame:
    """Forward-fill prices onto a common time grid so that markets can be compared."""
    return price_history.align_prices(open_tables(spark, folder).prices, grid, max_age)


def daily_price_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily volatility and maximum adverse move for long and short legs."""
    return price_history.daily_risk(open_tables(spark, folder).prices)


def daily_funding_accrual(
    spark: SparkSession, folder: str, end_time: datetime = defaults.HISTORY_END
) -> DataFrame:
    """Compute accrued funding per market and UTC day, up to `end_time`."""
    tables = open_tables(spark, folder)
    return rate_history.daily_accrual(tables.rates, tables.markets, end_time)


def funding_rate_spikes(
    spark: SparkSession,
    folder: str,
    lookback: timedelta = 72 * HOUR,
    min_baseline: int = 5,
    threshold: int | Fraction = 3,
) -> DataFrame:
    """Return rates more than `threshold` standard deviations from their market's trailing mean."""
    return rate_history.detect_spikes(
        open_tables(spark, folder).rates, lookback, min_baseline, threshold
    )


def smoothed_funding_rates(
    spark: SparkSession, folder: str, alpha: float = 0.25
) -> DataFrame:
    """Apply exponential smoothing to each market's rates to reduce noise."""
    versions = open_tables(spark, folder).rates.select(
        "funding_rate_id", "market_id", "effective_from", "rate_value"
    )
    smoothed = smooth_exponentially(
        versions, "market_id", "effective_from", "rate_value", alpha
    )
    return smoothed.select(
        *versions.columns, smoothed["smoothed"].alias("smoothed_rate")
    )
