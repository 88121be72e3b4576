"""Compute snapshots of profitable pairs and append each one to the archive atomically."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import epoch_micros, floor_divide, timestamp_literal, now
from carrydesk.functions.rules import row_violation_conditions
from carrydesk.jobs.history import merge_latest_prices, merge_observations
from carrydesk.jobs.ids import assign_sequential_ids
from carrydesk.jobs.loads import raise_on_violations
from carrydesk.operators.grid import Grid
from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.plans.as_of import build_historical_snapshots
from carrydesk.plans.audits import findings
from carrydesk.plans.feeds import (
    MARKET_NAME_KEY,
    any_of,
    market_names,
    extract_rate_observations,
    extract_valid_ticks,
)
from carrydesk.plans.markets import current_prices, current_rates, quoted_markets
from carrydesk.plans.scoring import profitable_pairs
from carrydesk.session import new_temp_path, checkpoint_with_metrics, run_concurrently
from carrydesk.sources.catalog import LATEST_PRICES, OPPORTUNITIES
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.store import Transaction, Store
from carrydesk.sources.tables import TableSource

log = logging.getLogger(__name__)

SNAPSHOTS_PER_COMMIT = 100
_FEED_WATERMARK_KEY = "feeds_read_until"
_COLUMNS_WITHOUT_ID = (*OPPORTUNITIES.columns[1:], "fine_profit")


class AppendResult(NamedTuple):
    """The rows a refresh appended to the archive, and their count."""

    rows: DataFrame
    row_count: int


def refresh(store: Store, at: datetime | None = None) -> AppendResult:
    """Append the currently profitable pairs with timestamp `at` (default: the current time).

    Raises:
        RuleViolation: One of the pairs already exists for that timestamp. Nothing is written.
    """
    with store.transaction() as txn:
        return append_snapshot(txn, at or now(), current_prices(txn))


def refresh_from_feeds(
    store: Store,
    rate_feed: DataFrame,
    price_feed: DataFrame,
    at: datetime,
    market_lookup: Lookup | None = None,
) -> AppendResult | None:
    """Ingest the feed records loaded since the last scheduled run, then append a snapshot.

    Rates, prices, snapshot and watermark are committed atomically. A run at or before the stored
    watermark is a no-op and returns None, so a schedule is safe to restart. Runs can share one
    `build_market_lookup` result as long as no market is listed or delisted between them.
    """
    store.catch_up()
    in_load_window = F.col("loaded_at") <= timestamp_literal(at)
    if (watermark := store.marks.get(_FEED_WATERMARK_KEY)) is not None:
        if watermark >= epoch_micros(at):
            log.info("the run at %s is already in the store", at)
            return None
        in_load_window &= F.col("loaded_at") > F.timestamp_micros(F.lit(watermark))
    with store.transaction() as txn:
        prices = ingest_feeds(
            txn,
            rate_feed.filter(in_load_window),
            price_feed.filter(in_load_window),
            market_lookup,
        )
        txn.marks[_FEED_WATERMARK_KEY] = epoch_micros(at)
        return append_snapshot(txn, at, prices)


def replay_schedule(
    store: Store,
    rate_feed: DataFrame,
    price_feed: DataFrame,
    run_times: Iterable[datetime],
) -> None:
    """Replay the runs at past `run_times` sequentially, building the market lookup once."""
    market_lookup = build_market_lookup(store.catch_up())
    for at in run_times:
        refresh_from_feeds(store, rate_feed, price_feed, at, market_lookup)


def build_market_lookup(tables: TableSource) -> Lookup:
    """Materialize the market name-to-id lookup for reuse across joins."""
    return Lookup.computed(
        market_names(tables), *MARKET_NAME_KEY, expects=FactTableHint.MANY
    )


def ingest_feeds(
    txn: Transaction,
    rate_feed: DataFrame,
    price_feed: DataFrame,
    market_lookup: Lookup | None = None,
) -> DataFrame:
    """Merge feed records into the rate history and latest prices, and return the latest prices."""
    market_lookup = market_lookup or build_market_lookup(txn)
    run_concurrently(
        txn.spark,
        [
            lambda: merge_observations(
                txn, extract_rate_observations(rate_feed, market_lookup)
            ),
            lambda: merge_latest_prices(
                txn, extract_valid_ticks(price_feed, market_lookup)
            ),
        ],
    )
    return txn.read(LATEST_PRICES)


def append_snapshot(txn: Transaction, at: datetime, prices: DataFrame) -> AppendResult:
    """Score the current rates in `txn` with the latest `prices` and append the profitable pairs."""
    market_quotes = quoted_markets(txn.markets, current_rates(txn.open_rates), prices)
    pairs = profitable_pairs(market_quotes).withColumn(
        "calculated_at", timestamp_literal(at)
    )
    return _append_to_archive(txn, pairs, _read_opportunities_between(txn, at, at))


def backfill(
    store: Store, grid: Grid, instants_per_commit: int = SNAPSHOTS_PER_COMMIT
) -> None:
    """Append the snapshots that refreshes at the timestamps in `grid` would have written.

    All snapshots are computed in one pass over the history, staged in the shared directory and
    committed in batches. Timestamps already in the archive are skipped, so an interrupted
    backfill is safe to rerun.
    """
    existing = _read_opportunities_between(store.catch_up(), grid.start, grid.end)
    existing_times = existing.filter(grid.holds("calculated_at")).select(
        "calculated_at"
    )
    completed_runs = Lookup.computed(existing_times.distinct(), "calculated_at")
    if completed_runs.row_count == len(grid):
        return
    pairs = build_historical_snapshots(store.markets, store.rates, store.prices, grid)
    batch_col = floor_divide(F.col("step"), instants_per_commit).alias("piece")
    missing = pairs.join(F.broadcast(completed_runs.rows), "calculated_at", "left_anti")
    staging_dir = new_temp_path(store.spark, "backfill")
    missing.select(*_COLUMNS_WITHOUT_ID, batch_col).write.parquet(
        staging_dir, partitionBy="piece"
    )

    for batch_id, batch_grid in enumerate(grid.pieces(instants_per_commit)):
        if HadoopFileSystem(store.spark, staging_dir).exists(
            path := f"{staging_dir}/piece={batch_id}"
        ):
            with store.transaction() as txn:
                existing = _read_opportunities_between(
                    txn, batch_grid.start, batch_grid.end
                )
                _append_to_archive(txn, store.spark.read.parquet(path), existing)


def _read_opportunities_between(
    tables: TableSource, start: datetime, end: datetime
) -> DataFrame:
    pruned = tables.read(OPPORTUNITIES, OPPORTUNITIES.partitioning.between(start, end))
    return pruned.filter(
        F.col("calculated_at").between(timestamp_literal(start), timestamp_literal(end))
    )


def _append_to_archive(
    txn: Transaction, pairs: DataFrame, existing: DataFrame
) -> AppendResult:
    """Validate `pairs` against row rules and `existing` keys, assign ids, and append them.

    Within each snapshot, ids are assigned in descending order of profit.
    """
    (key,) = OPPORTUNITIES.unique_keys
    existing_keys = existing.select(*key.columns, F.lit(True).alias("is_stored"))
    violations = row_violation_conditions(OPPORTUNITIES, _COLUMNS_WITHOUT_ID) | {
        key.name: F.col("is_stored")
    }
    rows, (row_count, invalid_count) = checkpoint_with_metrics(
        pairs.select(*_COLUMNS_WITHOUT_ID).join(
            existing_keys, list(key.columns), "left"
        ),
        F.count("*"),
        F.count_if(any_of(violations)),
    )
    if invalid_count:
        raise_on_violations(findings(rows, key.columns, violations))

    log.info("appending %d opportunities", row_count)
    sort_order = ["calculated_at", F.desc("fine_profit"), "market1_id", "market2_id"]
    with_ids = assign_sequential_ids(txn, OPPORTUNITIES, rows, sort_order, row_count)
    return AppendResult(txn.append(OPPORTUNITIES, with_ids.rows), row_count)
