"""Load feeds into their target tables. Rejected batches are recorded in `refused_lines`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.jobs import loads
from carrydesk.jobs.ids import get_max_id, reject_supplied_ids
from carrydesk.operators.numbering import number_rows
from carrydesk.plans.loading import build_load_summary
from carrydesk.queries import defaults
from carrydesk.queries.workspace import DIMENSIONS, shallow_clone_store
from carrydesk.sources.catalog import (
    EXCHANGE_FEED,
    EXCHANGES,
    FEED_TARGETS,
    MARKET_FEED,
    MARKETS,
    PRICE_FEED,
    PRICES,
    RATE_FEED,
    RATES,
    TOKEN_FEED,
    TOKENS,
)
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export


def load_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Insert exchanges whose name and code are both new, and return the updated table."""
    store, _ = _load(spark, folder, EXCHANGE_FEED)
    return store.read_traced(EXCHANGES)


def load_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Insert tokens whose symbol is new, and return the updated table."""
    store, _ = _load(spark, folder, TOKEN_FEED)
    return store.read_traced(TOKENS)


def load_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return markets whose token and symbol are both new to their exchange."""
    _, result = _load(spark, folder, MARKET_FEED)
    return result.inserted


def load_funding_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return rate versions, skipping duplicate start times and extra current rates."""
    _, result = _load(spark, folder, RATE_FEED)
    return result.inserted


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each tick's event time from its delay, then insert and return the new ticks."""
    _, result = _load(spark, folder, PRICE_FEED)
    return result.inserted


def _load(
    spark: SparkSession, folder: str, feed: Table
) -> tuple[Store, loads.LoadResult]:
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, FEED_TARGETS[feed])
    return store, loads.load_feed(store, feed, export.read(feed))


def generate_markets(
    spark: SparkSession,
    folder: str,
    codes: Sequence[str] = defaults.MAIN_EXCHANGES,
    quote: str = loads.DEFAULT_QUOTE,
    interval: int = loads.DEFAULT_INTERVAL,
) -> DataFrame:
    """Create a market per token on each exchange in `codes`; return all markets with `is_new`."""
    store = shallow_clone_store(Export(spark, folder), *DIMENSIONS)
    max_existing_id = get_max_id(store.markets, MARKETS)
    loads.generate_markets(store, codes, quote, interval)
    return store.markets.withColumn("is_new", F.col("market_id") > max_existing_id)


def price_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the price load and return each batch's row counts by outcome."""
    export = Export(spark, folder)
    return build_load_summary(export.read(PRICE_FEED), PRICES, export)


def rate_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the rate load and return per-batch counts, including silently skipped rows."""
    export = Export(spark, folder)
    return build_load_summary(export.read(RATE_FEED), RATES, export)


def assign_price_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive IDs to price feed rows in arrival order, after the highest stored ID."""
    export = Export(spark, folder)
    feed = reject_supplied_ids(
        PRICE_FEED.require_columns(export.as_delivered(PRICE_FEED)), PRICES
    )
    lines = feed.select("line_id", "loaded_at").distinct()
    max_existing_id = get_max_id(export.prices, PRICES)
    return number_rows(
        lines, ["loaded_at", "line_id"], PRICES.id_column, max_existing_id
    ).rows
