"""End-to-end pipeline from raw feeds to the opportunities report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from carrydesk.functions.clock import now
from carrydesk.jobs.lifecycle import reset_tables
from carrydesk.jobs.loads import add_feed, add_markets
from carrydesk.jobs.publish import publish_reports
from carrydesk.jobs.refresh import append_snapshot
from carrydesk.plans.markets import current_prices, market_labels
from carrydesk.plans.reports import archive_report
from carrydesk.session import run_concurrently
from carrydesk.sources.catalog import EXCHANGE_FEED, PRICE_FEED, RATE_FEED, TOKEN_FEED
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Transaction, Store
from carrydesk.sources.tables import Export


def rebuild_from_feeds(
    feeds: Export,
    store: Store,
    exchange_codes: Sequence[str],
    run_time: datetime | None = None,
) -> DataFrame:
    """Reset, reload and refresh the store, publish reports, and return the opportunities report.

    Every token is listed on the exchanges in `exchange_codes`. Reports are written to `reports`
    inside the store's folder. The rebuild is a single atomic commit, so the old data stays visible
    until it completes. Every stage is deterministic, so a rerun produces the same store.
    """
    with store.transaction() as txn:
        reset_tables(txn)
        _load_feeds_concurrently(txn, feeds, EXCHANGE_FEED, TOKEN_FEED)
        add_markets(txn, exchange_codes)
        _load_feeds_concurrently(txn, feeds, RATE_FEED, PRICE_FEED)
        append_snapshot(txn, run_time or now(), current_prices(txn))
    publish_reports(store, f"{store.location}/reports")
    return archive_report(store.opportunities, market_labels(store))


def _load_feeds_concurrently(txn: Transaction, export: Export, *feeds: Table) -> None:
    loads = [partial(add_feed, txn, feed, export.as_delivered(feed)) for feed in feeds]
    run_concurrently(txn.spark, loads)
