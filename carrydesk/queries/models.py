"""Estimates and predictions from models fitted to historical data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from carrydesk.functions.clock import HOUR
from carrydesk.models.bad_ticks import score_ticks
from carrydesk.models.exchange_bias import estimate_funding_bias
from carrydesk.models.forecast import forecast_rates
from carrydesk.models.market_groups import cluster_by_funding
from carrydesk.models.regimes import fit_funding_regimes
from carrydesk.models.reversion import estimate_spread_reversion
from carrydesk.models.survival import predict_survival
from carrydesk.plans.markets import current_rates, exchange_codes
from carrydesk.queries import defaults
from carrydesk.sources.store import open_tables


def exchange_funding_bias(
    spark: SparkSession, folder: str, num_iterations: int = 20
) -> DataFrame:
    """Estimate each exchange's daily funding bias relative to the others, controlling for token."""
    tables = open_tables(spark, folder)
    biases = estimate_funding_bias(
        tables.markets, current_rates(tables.open_rates), num_iterations
    )
    labelled = biases.join(exchange_codes(tables.exchanges), "exchange_id")
    return labelled.select("exchange", "market_count", "bias")


def forecast_funding_rates(
    spark: SparkSession, folder: str, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train on rates before `cutoff` and forecast each later rate one step ahead."""
    tables = open_tables(spark, folder)
    return forecast_rates(tables.markets, tables.rates, cutoff)


def predict_opportunity_survival(
    spark: SparkSession, folder: str, held_out_runs: int = 5
) -> DataFrame:
    """Predict how likely each opportunity in the latest runs is to last long enough to trade."""
    return predict_survival(open_tables(spark, folder).opportunities, held_out_runs)


def cluster_markets_by_funding(
    spark: SparkSession, folder: str, k: int = 4
) -> DataFrame:
    """Cluster markets by funding mean and volatility, numbering clusters by ascending mean."""
    tables = open_tables(spark, folder)
    return cluster_by_funding(tables.markets, tables.rates, k)


def fit_spread_reversion(
    spark: SparkSession, folder: str, max_spread_pct: int = 2, min_samples: int = 10
) -> DataFrame:
    """Estimate mean reversion by regressing each pair's price spread on its one-hour lag."""
    tables = open_tables(spark, folder)
    return estimate_spread_reversion(
        tables.markets, tables.prices, max_spread_pct, min_samples
    )


def detect_bad_ticks(
    spark: SparkSession, folder: str, threshold: float = 10.0
) -> DataFrame:
    """Score each tick against its market's baseline and flag likely feed errors."""
    tables = open_tables(spark, folder)
    return score_ticks(tables.markets, tables.prices, threshold)


def detect_funding_regimes(
    spark: SparkSession, folder: str, period: timedelta = 8 * HOUR
) -> DataFrame:
    """Segment each token's history into calm, crowded-long and crowded-short regimes."""
    tables = open_tables(spark, folder)
    return fit_funding_regimes(tables.markets, tables.rates, period)
