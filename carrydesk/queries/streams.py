"""Queries that run a streaming job over an exported feed until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrydesk.queries.workspace import (
    DIMENSIONS,
    create_empty_store,
    shallow_clone_store,
)
from carrydesk.sources.arrivals import read_feed_stream, replay_in_line_order
from carrydesk.sources.catalog import PRICE_FEED, PRICES, RATE_FEED, RATES
from carrydesk.sources.schema import Table
from carrydesk.sources.tables import Export
from carrydesk.streaming import ingest, monitors, ticks

REPLAY_TRIGGERS = 2


def stream_price_ingest(
    spark: SparkSession, folder: str, max_triggers: int = REPLAY_TRIGGERS
) -> DataFrame:
    """Append streamed prices to the history exactly once; return the appended ticks."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, PRICES)
    price_stream = replay_in_line_order(export, PRICE_FEED, max_triggers)
    ingest.ingest_prices(price_stream, store).awaitTermination()
    return store.read_fed(PRICES)


def stream_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 rate history from streamed observations, including late arrivals."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS)
    ingest.ingest_rates(_read_feed_stream(export, RATE_FEED), store).awaitTermination()
    return store.read_traced(RATES).select(
        "market_id",
        "effective_from",
        "effective_to",
        "rate_value",
        "is_current",
        "line_id",
    )


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh on every micro-batch of the rate and price feeds; return the latest snapshot."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, RATES, PRICES)
    rate_stream = _read_feed_stream(export, RATE_FEED)
    price_stream = _read_feed_stream(export, PRICE_FEED)
    ingest.refresh_continuously(rate_stream, price_stream, store).awaitTermination()
    return ingest.read_latest_snapshot(store).drop("arbitrage_id")


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest streamed price per market; return its final state."""
    export = Export(spark, folder)
    output = create_empty_store(spark)
    monitors.keep_price_board(
        _read_feed_stream(export, PRICE_FEED), export, output
    ).awaitTermination()
    return output.read(monitors.PRICE_BOARD)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor price feed volume, nulls and latency per exchange over a one-hour sliding window."""
    export = Export(spark, folder)
    output = create_empty_store(spark)
    monitors.watch_feed_health(
        _read_feed_stream(export, PRICE_FEED), export, output
    ).awaitTermination()
    return output.read(monitors.FEED_HEALTH)


def stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build 15-minute price bars by event time, updating them as late ticks arrive."""
    export = Export(spark, folder)
    output = create_empty_store(spark)
    ticks.build_bars(
        _read_feed_stream(export, PRICE_FEED), export, output
    ).awaitTermination()
    return output.read(ticks.PRICE_BARS)


def stream_quote_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each market's ticks, starting a new session after a gap of over 30 minutes."""
    export = Export(spark, folder)
    output = create_empty_store(spark)
    ticks.track_sessions(
        _read_feed_stream(export, PRICE_FEED), export, output
    ).awaitTermination()
    return output.read(ticks.QUOTE_SESSIONS)


def stream_spread_alerts(
    spark: SparkSession, folder: str, max_triggers: int = REPLAY_TRIGGERS
) -> DataFrame:
    """Emit a single alert when two exchanges quote a token over 0.5% apart within a minute."""
    export = Export(spark, folder)
    output = create_empty_store(spark)
    price_stream = replay_in_line_order(export, PRICE_FEED, max_triggers)
    ticks.raise_alerts(price_stream, export, output).awaitTermination()
    return output.read(ticks.SPREAD_ALERTS)


def _read_feed_stream(export: Export, feed: Table) -> DataFrame:
    return read_feed_stream(export.spark, feed, export.path(feed))
