"""Screen current pairs for trading opportunities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carrydesk.plans import screening
from carrydesk.plans.markets import (
    current_prices,
    current_rates,
    labelled_state,
    market_labels,
    quoted_markets,
    token_symbols,
)
from carrydesk.queries import defaults
from carrydesk.sources.store import open_tables


def best_pair_per_token(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's top-ranked long/short pair and its number of candidate pairs."""
    return screening.best_pairs(labelled_state(open_tables(spark, folder)))


def daily_carry_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's daily carry and break-even days, normalizing across funding intervals."""
    return screening.daily_carry(labelled_state(open_tables(spark, folder)))


def fee_and_age_scenarios(
    spark: SparkSession,
    folder: str,
    scenarios: Sequence[screening.Scenario] = defaults.SCENARIOS,
    as_of: datetime = defaults.HISTORY_END,
) -> DataFrame:
    """Count profitable pairs per token under each scenario's fee and maximum price age."""
    tables = open_tables(spark, folder)
    markets = tables.markets.join(token_symbols(tables.tokens), "token_id")
    state = quoted_markets(
        markets, current_rates(tables.open_rates), current_prices(tables)
    )
    return screening.evaluate_scenarios(state, scenarios, as_of)


def funding_rate_matrix(
    spark: SparkSession, folder: str, codes: Sequence[str] = defaults.MAIN_EXCHANGES
) -> DataFrame:
    """Pivot each token's rates on the exchanges in `codes`, with min and max over all exchanges."""
    tables = open_tables(spark, folder)
    return screening.rate_matrix(
        market_labels(tables), current_rates(tables.open_rates), codes
    )
