"""Temporary stores for queries that write data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carrydesk.jobs.lifecycle import copy_tables
from carrydesk.session import new_temp_path
from carrydesk.sources.catalog import EXCHANGES, MARKETS, TOKENS
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export

DIMENSIONS = (EXCHANGES, TOKENS, MARKETS)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared folder."""
    return Store(spark, new_temp_path(spark, "store"))


def shallow_clone_store(export: Export, *tables: Table) -> Store:
    """Create a store in the shared folder that references `tables` in `export` without copying."""
    return Store.starting_as(export, new_temp_path(export.spark, "store"), tables)


def deep_clone_store(export: Export, *tables: Table) -> Store:
    """Create a store in the shared folder with its own copy of `tables` from `export`."""
    store = create_empty_store(export.spark)
    copy_tables(store, export, tables)
    return store
