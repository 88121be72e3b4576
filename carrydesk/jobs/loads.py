"""Load jobs: append feed lines to a stored table, skipping rows that already exist.

Stored rows are never updated, so rerunning a load inserts nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.errors import RuleViolation
from carrydesk.functions.clock import timestamp_literal, now
from carrydesk.functions.rules import row_violation_conditions
from carrydesk.jobs.history import merge_latest_prices
from carrydesk.jobs.ids import assign_sequential_ids, last_id, reject_supplied_ids
from carrydesk.operators.lookup import Lookup
from carrydesk.plans.audits import findings
from carrydesk.plans.feeds import conform_lines, with_missing_columns
from carrydesk.plans.loading import (
    find_delivery_violations,
    select_lines_to_insert,
    validate_lines,
    listing_candidates,
    exclude_existing_rows,
    find_conflict_candidates,
)
from carrydesk.session import checkpoint_with_metrics, run_concurrently
from carrydesk.sources.catalog import (
    FEED_TARGETS,
    MARKETS,
    LATEST_PRICES,
    OPPORTUNITIES,
    PRICES,
    RATES,
    REJECTED_LINES,
    UNCHAINED_MARKETS,
)
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Transaction, Store

log = logging.getLogger(__name__)

DEFAULT_QUOTE = "USDT"
DEFAULT_INTERVAL = 8
_EXAMPLES_IN_ERROR = 5

# All loads record rejections in the same table, so concurrent writes must be serialized.
_REJECTIONS_LOCK = Lock()


class LoadResult(NamedTuple):
    """The inserted rows, with their `line_id`, and the lines that caused a batch to be rejected."""

    inserted: DataFrame
    refused: DataFrame


def load_feed(store: Store, feed: Table, delivery: DataFrame) -> LoadResult:
    """Load a `delivery` of `feed` into the feed's target table.

    Lines that reference an unknown parent are dropped. If a line fails validation, it is recorded
    in `refused_lines` and its whole batch is rejected; the other batches are still loaded.
    """
    with store.transaction() as draft:
        return add_feed(draft, feed, delivery)


def add_feed(draft: Transaction, feed: Table, delivery: DataFrame) -> LoadResult:
    """Run `load_feed` in an open transaction. Feeds for unrelated tables can run concurrently."""
    table = FEED_TARGETS[feed]
    padded = with_missing_columns(reject_supplied_ids(delivery, table), table)
    conformed = conform_lines(feed.require_columns(padded).select(*feed.columns), table)

    def validate() -> tuple[DataFrame, list[int]]:
        return checkpoint_with_metrics(
            validate_lines(conformed, table, draft), F.count("violations")
        )

    (lines, (invalid_count,)), _ = run_concurrently(
        draft.spark, [validate, partial(last_id, draft, table)]
    )
    invalid_lines = lines.dropna(subset="violations")
    if invalid_count:
        log.warning(
            "%s: %d lines refuse their batches, see refused_lines",
            feed.name,
            invalid_count,
        )

    def insert() -> DataFrame:
        rejected_batches = Lookup(
            invalid_lines.select("batch_id").distinct(), ["batch_id"], invalid_count
        )
        accepted = rejected_batches.join(lines, "left_anti").select(
            "line_id", *table.columns[1:]
        )
        new_lines = select_lines_to_insert(
            accepted, find_conflict_candidates(draft, table, lines), table
        )
        return append_records(draft, table, new_lines)

    record_rejections = partial(_record_rejections, draft, table, invalid_lines)
    return LoadResult(*run_concurrently(draft.spark, [insert, record_rejections]))


def _record_rejections(
    draft: Transaction, table: Table, faulty: DataFrame
) -> DataFrame:
    rejection_columns = {
        "table_name": F.lit(table.name),
        "violation": F.explode("violations"),
    }
    rejections = (
        faulty.withColumns(rejection_columns).select(*REJECTED_LINES.columns).distinct()
    )
    with _REJECTIONS_LOCK:
        existing = draft.read(REJECTED_LINES)
        draft.add(
            REJECTED_LINES,
            rejections.join(existing, list(REJECTED_LINES.row_key), "left_anti"),
        )
    return rejections


def append_records(draft: Transaction, table: Table, lines: DataFrame) -> DataFrame:
    """Append lines with sequential ids in `line_id` order, and keep derived tables in sync."""
    appended = draft.append(
        table, assign_sequential_ids(draft, table, lines, ["line_id"]).rows
    )
    if table is PRICES and draft.has(LATEST_PRICES):
        merge_latest_prices(draft, appended)
    if table is RATES and draft.has(UNCHAINED_MARKETS):
        unchained = draft.read(UNCHAINED_MARKETS).union(appended.select("market_id"))
        draft.replace(UNCHAINED_MARKETS, unchained.distinct())
    return appended


def load_opportunities(
    store: Store, delivery: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Append externally computed opportunities and return them with their new ids.

    If the delivery omits `calculated_at`, it defaults to `at`, or else the current time. Supplied
    values are stored unchanged.

    Raises:
        SchemaMismatch: The delivery is missing a column, has one of the wrong type, or supplies ids.
        RuleViolation: A row has a null, an unknown market or the same market on both legs, or its
            pair and timestamp already exist or are duplicated in the delivery. Nothing is written.
    """
    table = OPPORTUNITIES
    rows = reject_supplied_ids(delivery, table).withColumn(
        table.id_column, F.lit(0).cast("long")
    )
    if "calculated_at" not in rows.columns:
        rows = rows.withColumn("calculated_at", timestamp_literal(at or now()))
    rows = table.require_columns(rows).select(*table.columns[1:])
    with store.transaction() as draft:
        raise_on_violations(find_delivery_violations(rows, table, draft))
        sort_columns = ["calculated_at", "market1_id", "market2_id"]
        return draft.append(
            table, assign_sequential_ids(draft, table, rows, sort_columns).rows
        )


def generate_markets(
    store: Store,
    codes: Sequence[str],
    quote: str = DEFAULT_QUOTE,
    interval: int = DEFAULT_INTERVAL,
) -> DataFrame:
    """Create a `<token><quote>` market per token on each exchange in `codes`; return the new rows.

    A market is skipped if its exchange already lists the token or the symbol.
    """
    with store.transaction() as draft:
        return add_markets(draft, codes, quote, interval)


def add_markets(
    draft: Transaction,
    codes: Sequence[str],
    quote: str = DEFAULT_QUOTE,
    interval: int = DEFAULT_INTERVAL,
) -> DataFrame:
    """Run `generate_markets` in an open transaction."""
    candidates = listing_candidates(
        draft.exchanges, draft.tokens, codes, quote, interval
    )
    raise_on_violations(
        findings(
            candidates,
            ["symbol"],
            row_violation_conditions(MARKETS, candidates.columns),
        )
    )
    new_markets = exclude_existing_rows(candidates, draft.markets, *MARKETS.unique_keys)
    with_ids = assign_sequential_ids(
        draft, MARKETS, new_markets, ["exchange_id", "token_id"]
    )
    return draft.append(MARKETS, with_ids.rows).select(*MARKETS.columns)


def raise_on_violations(violations: DataFrame) -> None:
    """Raise `RuleViolation` with a few example rows if `violations` is not empty."""
    json_rows = violations.select(F.to_json(F.struct("*")))
    if examples := [text for (text,) in json_rows.take(_EXAMPLES_IN_ERROR)]:
        raise RuleViolation(
            "\n".join(["nothing was written, because of rows like:", *examples])
        )
