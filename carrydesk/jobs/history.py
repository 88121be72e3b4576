"""Jobs that maintain the rate and price histories."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import EPOCH, MICROSECOND
from carrydesk.jobs.changes import build_key_lookup, upsert
from carrydesk.jobs.ids import assign_sequential_ids
from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.plans import price_history, rate_history
from carrydesk.plans.feeds import (
    build_market_lookup,
    extract_rate_observations,
    extract_valid_ticks,
)
from carrydesk.plans.markets import newest_prices
from carrydesk.session import checkpoint, checkpoint_with_metrics
from carrydesk.sources.catalog import (
    LATEST_PRICES,
    PRICES,
    RATE_CHANGES,
    RATES,
    UNCHAINED_MARKETS,
)
from carrydesk.sources.partitions import OPEN_PERIOD, periods_since
from carrydesk.sources.store import Transaction, Store


def merge_rate_feed(store: Store, rate_feed: DataFrame) -> None:
    """Merge the feed's observations into the rate history, closing the versions they supersede."""
    with store.transaction() as txn:
        merge_observations(
            txn, extract_rate_observations(rate_feed, build_market_lookup(txn))
        )


def merge_observations(txn: Transaction, observations: DataFrame) -> None:
    """Add a version for each new observation and rebuild the affected markets' version chains.

    Versions are partitioned by end date, so only partitions from the earliest observation onward
    are read, and only those with a changed version are rewritten. The exception is the first
    observation of a market with imported or loaded versions, which repairs its full history.

    The result does not depend on how the observations are batched across calls, or on the order
    of the calls.
    """
    if not txn.has(UNCHAINED_MARKETS):
        txn.add(UNCHAINED_MARKETS, txn.rates.select("market_id").distinct())
    unchained_markets = txn.read(UNCHAINED_MARKETS)
    partitioning = RATES.partitioning
    incoming_df = checkpoint(observations)
    bounds_df, (market_count, repair_count, first_day) = checkpoint_with_metrics(
        rate_history.compute_reprocessing_bounds(incoming_df, unchained_markets),
        F.count("*"),
        F.count_if(F.isnull("settled")),
        F.min(partitioning.at("settled")),
    )
    if not market_count:
        return
    affected_versions = rate_history.find_affected_versions(
        txn.read_traced(RATES, None if repair_count else periods_since(first_day)),
        Lookup(bounds_df, ["market_id"], market_count, FactTableHint.MANY),
        {day for day in txn.folder_periods(RATES) if first_day <= day < OPEN_PERIOD},
    )
    changes = _write_version_changes(
        txn, rate_history.upsert_observations(affected_versions, incoming_df)
    )
    if repair_count:
        repaired_markets = changes.select("market_id").distinct()
        txn.replace(
            UNCHAINED_MARKETS,
            unchained_markets.join(repaired_markets, "market_id", "left_anti"),
        )


def _write_version_changes(txn: Transaction, versions: DataFrame) -> DataFrame:
    """Rebuild version chains, assign ids to new versions, then upsert and return the changes."""
    is_new = F.isnull(RATES.id_column)
    versions, (version_count,) = checkpoint_with_metrics(
        versions.withColumn("old_day", F.when(~is_new, RATES.partitioning.of_row())),
        F.count("*"),
    )
    changes, (change_count, new_count, old_days) = checkpoint_with_metrics(
        rate_history.rebuild_version_chains(
            rate_history.build_version_timeline(versions, version_count)
        ),
        F.count("*"),
        F.count_if(is_new),
        F.collect_set("old_day"),
    )
    if change_count:
        new_versions = changes.filter(is_new).drop(RATES.id_column)
        inserts_df = assign_sequential_ids(
            txn, RATES, new_versions, ["line_id"], new_count
        ).rows
        replaced_keys = build_key_lookup(
            RATES, changes.filter(~is_new), change_count - new_count
        )
        upsert(
            txn,
            RATES,
            changes.filter(~is_new).unionByName(inserts_df),
            replaced_keys,
            old_days,
        )
    return changes


def build_latest_prices(store: Store) -> None:
    """Create the latest prices table if it is missing, so refreshes need not scan the history."""
    with store.transaction() as txn:
        if not txn.has(LATEST_PRICES):
            txn.replace(LATEST_PRICES, newest_prices(txn.prices))


def merge_price_feed(store: Store, price_feed: DataFrame) -> None:
    """Merge the price feed into the latest prices table."""
    with store.transaction() as txn:
        merge_latest_prices(
            txn, extract_valid_ticks(price_feed, build_market_lookup(txn))
        )


def merge_latest_prices(txn: Transaction, ticks: DataFrame) -> None:
    """Upsert `ticks` into the latest prices table, keeping the latest price for each market."""
    table_exists = txn.has(LATEST_PRICES)
    existing_df = (
        txn.read_traced(LATEST_PRICES) if table_exists else newest_prices(txn.prices)
    )
    candidates = ticks.unionByName(existing_df, allowMissingColumns=True)
    txn.replace(LATEST_PRICES, price_history.latest_ticks(candidates, ["market_id"]))


def compact_rates(store: Store) -> DataFrame:
    """Write and return `rate_changes`, the history without consecutive duplicate rates."""
    with store.transaction() as txn:
        return txn.replace(RATE_CHANGES, rate_history.compact_versions(txn.rates))


def downsample_prices(store: Store, cutoff: datetime) -> None:
    """Keep one tick per market and hour before `cutoff`, preserving each market's latest price."""
    old_days = PRICES.partitioning.between(EPOCH, cutoff - MICROSECOND)
    with store.transaction() as txn:
        txn.rewrite(PRICES, old_days, partial(price_history.thinned, cutoff=cutoff))
