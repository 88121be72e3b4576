"""Live metrics for the price feed.

The outputs have one row per market, or per exchange and window, so state stays small without a
watermark and late data is never dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrydesk.jobs.changes import build_key_lookup, upsert
from carrydesk.operators.lookup import Lookup
from carrydesk.plans.feeds import (
    MARKET_NAME_KEY,
    build_market_lookup,
    valid_price_lines,
)
from carrydesk.plans.price_history import latest_ticks
from carrydesk.session import checkpoint_with_metrics
from carrydesk.sources.catalog import PRICE, TEXT, TIMESTAMP, LONG
from carrydesk.sources.partitions import Partitioning
from carrydesk.sources.schema import Field, Table
from carrydesk.sources.store import Transaction, Store
from carrydesk.sources.tables import TableSource
from carrydesk.streaming.triggers import start

UNKNOWN_EXCHANGE = "(unknown code)"
LATE_AFTER_MS = 300_000

PRICE_BOARD = Table(
    "price_board",
    description="The newest streamed price of every market.",
    fields=(
        Field("exchange", TEXT),
        Field("token", TEXT),
        Field("price", PRICE),
        Field("last_update", TIMESTAMP),
        Field("line_id", LONG),
    ),
    row_key=("exchange", "token"),
)

FEED_HEALTH = Table(
    "feed_health",
    description="Volume, missing values and delays of each exchange's prices over a sliding hour.",
    fields=(
        Field("exchange", TEXT),
        Field("window_start", TIMESTAMP),
        Field("row_count", LONG),
        Field("incomplete_count", LONG),
        Field("late_count", LONG),
        Field("ahead_count", LONG),
        Field("max_delay_ms", LONG, required=False),
    ),
    row_key=("exchange", "window_start"),
    partitioning=Partitioning("window_start"),
    file_order=("window_start",),
)


def keep_price_board(
    lines: DataFrame, tables: TableSource, output: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `price_board` in `output` with the latest price of each market in `tables`.

    The table is the query's only state. Lines are joined to the market lookup first, so it holds
    at most one row per market, and only for markets that are listed when the line arrives.
    """

    def update_price_board(txn: Transaction, batch_df: DataFrame) -> None:
        matched_df = build_market_lookup(tables.catch_up()).join(
            valid_price_lines(batch_df)
        )
        ticks_df = matched_df.select(*MARKET_NAME_KEY, *PRICE_BOARD.columns[2:])
        candidates_df = txn.read(PRICE_BOARD).union(ticks_df)
        txn.replace(PRICE_BOARD, latest_ticks(candidates_df, list(PRICE_BOARD.row_key)))

    return start(output, PRICE_BOARD.name, lines, update_price_board, every)


def watch_feed_health(
    lines: DataFrame, tables: TableSource, output: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `feed_health` in `output` over one-hour arrival windows sliding by 15 minutes.

    All rows are counted, including duplicates. Exchanges are read from `tables` once at startup.
    Aggregates are kept in Spark's streaming state, and each micro-batch overwrites only the daily
    partitions that it changed.
    """
    delay = F.col("delay_ms")
    exchanges_df = tables.exchanges.select("code", "code").toDF(
        "exchange_code", "exchange"
    )
    metrics_df = (
        Lookup.of(exchanges_df, "exchange_code")
        .join(lines, "left")
        .fillna(UNKNOWN_EXCHANGE, "exchange")
        .groupBy("exchange", F.window("loaded_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("price") | delay.isNull()).alias("incomplete_count"),
            F.count_if(delay > LATE_AFTER_MS).alias("late_count"),
            F.count_if(delay < 0).alias("ahead_count"),
            F.max(delay).alias("max_delay_ms"),
        )
        .withColumn("window_start", F.col("window.start"))
    )

    def upsert_metrics(txn: Transaction, updates_df: DataFrame) -> None:
        updates_df, (count, days) = checkpoint_with_metrics(
            updates_df, F.count("*"), FEED_HEALTH.partitioning.touched()
        )
        upsert(
            txn,
            FEED_HEALTH,
            updates_df,
            build_key_lookup(FEED_HEALTH, updates_df, count),
            days,
        )

    return start(output, FEED_HEALTH.name, metrics_df, upsert_metrics, every)
