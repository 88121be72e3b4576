"""Opportunity snapshot queries: one-off refreshes, scheduled refreshes and backfills."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carrydesk.errors import RuleViolation
from carrydesk.jobs.rebuild import rebuild_from_feeds
from carrydesk.jobs.refresh import backfill, refresh, replay_schedule
from carrydesk.operators.grid import Grid
from carrydesk.queries import defaults
from carrydesk.queries.workspace import (
    DIMENSIONS,
    create_empty_store,
    shallow_clone_store,
)
from carrydesk.sources.catalog import (
    MARKETS,
    OPPORTUNITIES,
    PRICE_FEED,
    PRICES,
    RATE_FEED,
    RATES,
)
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export

log = logging.getLogger(__name__)


def refresh_opportunities(
    spark: SparkSession, folder: str, as_of: datetime = defaults.HISTORY_END
) -> DataFrame:
    """Append profitable pairs, ranked by profit, as the `as_of` snapshot; return the new rows."""
    store = shallow_clone_store(
        Export(spark, folder), MARKETS, RATES, PRICES, OPPORTUNITIES
    )
    return refresh(store, as_of).rows


def refresh_reruns(
    spark: SparkSession,
    folder: str,
    timestamps: Sequence[datetime] = defaults.REFRESH_ATTEMPTS,
) -> DataFrame:
    """Refresh one store at each timestamp; a duplicate fails without blocking later attempts."""
    store = shallow_clone_store(
        Export(spark, folder), MARKETS, RATES, PRICES, OPPORTUNITIES
    )
    outcomes = []
    for attempt, as_of in enumerate(timestamps, 1):
        try:
            status, rows_added = "stored", refresh(store, as_of).row_count
        except RuleViolation as error:
            log.warning("the refresh at %s failed: %s", as_of, error)
            status, rows_added = "failed", 0
        outcomes.append(
            (attempt, as_of, status, rows_added, store.opportunities.count())
        )
    return create_literal_df(
        spark,
        outcomes,
        "attempt int, calculated_at timestamp, status string, rows_added bigint, rows_total bigint",
    )


def scheduled_refresh(
    spark: SparkSession, folder: str, schedule: Grid = defaults.SCHEDULED_REFRESHES
) -> DataFrame:
    """Ingest new feed records and refresh at each time in `schedule`; return all snapshots."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, RATES, PRICES)
    replay_schedule(store, export.read(RATE_FEED), export.read(PRICE_FEED), schedule)
    return _select_snapshot_columns(store)


def backfill_snapshots(
    spark: SparkSession, folder: str, grid: Grid = defaults.PAST_REFRESHES
) -> DataFrame:
    """Backfill a point-in-time snapshot for each historical timestamp in `grid`."""
    store = shallow_clone_store(Export(spark, folder), MARKETS, RATES, PRICES)
    backfill(store, grid)
    return _select_snapshot_columns(store)


def full_run(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: datetime = defaults.FEEDS_END,
    exchange_codes: Sequence[str] = defaults.MAIN_EXCHANGES,
) -> DataFrame:
    """Build the store at `location` from the raw feeds, then refresh, publish and report."""
    store = create_empty_store(spark) if location is None else Store(spark, location)
    return rebuild_from_feeds(Export(spark, folder), store, exchange_codes, as_of)


def _select_snapshot_columns(store: Store) -> DataFrame:
    other_columns = (
        name for name in OPPORTUNITIES.columns[1:] if name != "calculated_at"
    )
    return store.opportunities.select("calculated_at", *other_columns)
