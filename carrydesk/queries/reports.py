"""Standard reports on markets and pairs."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.jobs import publish
from carrydesk.plans import reports
from carrydesk.plans.markets import (
    current_prices,
    current_rates,
    labelled_state,
    market_labels,
)
from carrydesk.session import new_temp_path
from carrydesk.sources.store import open_tables

# Column summed to produce each published report's control total.
_CONTROL_TOTAL_COLUMNS = {
    "market_catalog": "funding_interval",
    "current_funding_rates": "rate_value",
    "latest_prices": "price",
    "funding_spread_pairs": "funding_spread",
    "price_spread_pairs": "price_spread_pct",
    "ranked_opportunities": "expected_profit_pct",
}


def market_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every market with its exchange, token and funding interval."""
    return reports.catalog_report(market_labels(open_tables(spark, folder)))


def current_funding_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's current funding rate (paid by longs), descending within each token."""
    tables = open_tables(spark, folder)
    return reports.rate_report(market_labels(tables), current_rates(tables.open_rates))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's latest price by event time, ignoring older ticks that arrive late."""
    tables = open_tables(spark, folder)
    return reports.price_report(market_labels(tables), current_prices(tables))


def funding_spread_pairs(
    spark: SparkSession, folder: str, min_spread: Decimal = reports.MIN_FUNDING_SPREAD
) -> DataFrame:
    """Return exchange pairs whose funding rates for a token differ by more than `min_spread`."""
    tables = open_tables(spark, folder)
    rates = current_rates(tables.open_rates)
    return reports.funding_spread_report(market_labels(tables), rates, min_spread)


def price_spread_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price spread for each token and exchange pair, widest first."""
    tables = open_tables(spark, folder)
    return reports.price_spread_report(market_labels(tables), current_prices(tables))


def market_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current rate and latest price of markets that have both, as pairing requires."""
    state = labelled_state(open_tables(spark, folder))
    return state.select("market_id", "exchange", "token", "rate_value", "price")


def ranked_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all long/short pairs by expected profit: funding spread minus absolute price spread."""
    return reports.ranking_report(labelled_state(open_tables(spark, folder)))


def opportunity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived opportunities with token and exchange labels, most profitable first."""
    tables = open_tables(spark, folder)
    return reports.archive_report(tables.opportunities, market_labels(tables))


def publish_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the six standard reports to `output` and return their control totals."""
    output = output or new_temp_path(spark, "reports")
    totals = (
        report_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.count_distinct("token").alias("token_count"),
            F.sum(_CONTROL_TOTAL_COLUMNS[name])
            .cast("decimal(38,8)")
            .alias("value_sum"),
        )
        for name, report_df in publish.publish_reports(
            open_tables(spark, folder), output
        ).items()
    )
    return reduce(DataFrame.union, totals)
