"""Queries that analyze archived opportunities across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrydesk.plans import archive
from carrydesk.plans.markets import market_labels, market_venues
from carrydesk.sources.store import open_tables


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position changes for each run: the pairs it opened, closed or kept."""
    return archive.changes_between_runs(open_tables(spark, folder).opportunities)


def opportunity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's streaks of consecutive profitable runs, with their length and peak."""
    return archive.find_episodes(open_tables(spark, folder).opportunities)


def top_opportunities_per_run(
    spark: SparkSession, folder: str, count: int = 20
) -> DataFrame:
    """Return the `count` most profitable stored opportunities for each run."""
    tables = open_tables(spark, folder)
    return archive.top_per_run(tables.opportunities, market_labels(tables), count)


def allocate_disjoint_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select each run's most profitable opportunities, using each market at most once."""
    return archive.allocate_disjoint_opportunities(
        open_tables(spark, folder).opportunities
    )


def exchange_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize profit by long and short exchange, with subtotals and a grand total."""
    tables = open_tables(spark, folder)
    return archive.summarize_by_exchange_pair(
        tables.opportunities, market_venues(tables)
    )


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each run's median and upper quantiles of expected profit with a mergeable sketch."""
    return archive.profit_quantiles(open_tables(spark, folder).opportunities)
