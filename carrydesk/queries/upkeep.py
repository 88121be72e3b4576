"""Store initialization and table maintenance queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carrydesk.jobs import history, lifecycle
from carrydesk.plans.inventory import column_inventory, control_totals
from carrydesk.plans.price_history import classify_upsert_outcomes
from carrydesk.queries import defaults
from carrydesk.queries.workspace import (
    DIMENSIONS,
    create_empty_store,
    deep_clone_store,
    shallow_clone_store,
)
from carrydesk.sources.catalog import (
    DELISTINGS,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
    RATE_FEED,
    RATES,
    STORED_TABLES,
)
from carrydesk.sources.tables import Export


def reset_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a populated store to six empty tables; list their columns as read from the store."""
    store = deep_clone_store(Export(spark, folder), *STORED_TABLES)
    lifecycle.reset(store)
    store.free_space()
    return column_inventory(store)


def import_store(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and import the six exported tables; return control totals for reconciliation."""
    store = create_empty_store(spark)
    lifecycle.import_tables(store, Export(spark, folder))
    return control_totals(store)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply delistings as cascading deletes to avoid orphaned rows; list the deleted rows."""
    export = Export(spark, folder)
    return lifecycle.delist(
        shallow_clone_store(export, *STORED_TABLES), export.read(DELISTINGS)
    )


def merge_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and late-arriving rate observations into the history; return the full history."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, RATES)
    history.merge_rate_feed(store, export.read(RATE_FEED))
    return store.read_traced(RATES)


def compact_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compacted rate history that merges contiguous versions with the same rate."""
    return history.compact_rates(shallow_clone_store(Export(spark, folder), RATES))


def upsert_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest prices table and upsert the feed into it; return each market's outcome."""
    export = Export(spark, folder)
    store = shallow_clone_store(export, *DIMENSIONS, PRICES)
    history.build_latest_prices(store)
    previous_prices = store.read(LATEST_PRICES)
    history.merge_price_feed(store, export.read(PRICE_FEED))
    return classify_upsert_outcomes(previous_prices, store.read(LATEST_PRICES))


def thin_price_history(
    spark: SparkSession, folder: str, cutoff: datetime = defaults.DOWNSAMPLE_CUTOFF
) -> DataFrame:
    """Downsample ticks before `cutoff` to hourly closes to save space; return remaining ticks."""
    store = deep_clone_store(Export(spark, folder), PRICES)
    history.downsample_prices(store, cutoff)
    store.free_space()
    return store.prices


def maintain_store(
    spark: SparkSession, folder: str, cutoff: datetime = defaults.DOWNSAMPLE_CUTOFF
) -> DataFrame:
    """Apply delistings, downsample and vacuum a copy of the tables; report row counts per table."""
    export = Export(spark, folder)
    return lifecycle.maintain(
        deep_clone_store(export, *STORED_TABLES), export.read(DELISTINGS), cutoff
    )
