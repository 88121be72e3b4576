"""Store lifecycle jobs: create, import, delist, compact and reclaim space."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from carrydesk.jobs.changes import gather
from carrydesk.jobs.history import downsample_prices
from carrydesk.jobs.ids import last_id
from carrydesk.jobs.loads import raise_on_violations
from carrydesk.plans.audits import union_with_table_name, find_constraint_violations
from carrydesk.plans.delisting import cascade_delete
from carrydesk.plans.inventory import row_counts, summarize_maintenance
from carrydesk.session import run_concurrently
from carrydesk.sources.catalog import DERIVED_TABLES, RULE_VIOLATIONS, STORED_TABLES
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Transaction, Store
from carrydesk.sources.tables import Export

log = logging.getLogger(__name__)


def reset(store: Store) -> None:
    """Drop everything in the store and create the six empty tables."""
    with store.transaction() as txn:
        reset_tables(txn)


def reset_tables(txn: Transaction) -> None:
    """Perform `reset` within an existing transaction."""
    txn.drop_all()
    for table in STORED_TABLES:
        txn.create(table)


def copy_tables(
    store: Store, export: Export, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Overwrite the store with a copy of exported `tables` whose rows are known to be valid."""
    with store.transaction() as txn:
        _copy(txn, export, tables)


def _copy(txn: Transaction, export: Export, tables: Sequence[Table]) -> None:
    source_dfs = run_concurrently(
        txn.spark, [partial(export.checked, table) for table in tables]
    )
    txn.drop_all()
    run_concurrently(
        txn.spark, [partial(txn.add, *pair) for pair in zip(tables, source_dfs)]
    )


def import_tables(store: Store, export: Export, strict: bool = False) -> DataFrame:
    """Overwrite the store with the six exported tables and return their constraint violations.

    The violations are also written to the `rule_violations` table.

    Raises:
        SchemaMismatch: A table is missing a column or has one of the wrong type.
        RuleViolation: There are violations and `strict` is set.
    """
    with store.transaction() as txn:
        _copy(txn, export, STORED_TABLES)
        violations = txn.replace(RULE_VIOLATIONS, find_constraint_violations(txn))
        if strict:
            raise_on_violations(violations)
        elif count := violations.count():
            log.warning(
                "imported with %d rule violations, see %s", count, RULE_VIOLATIONS.name
            )
    return violations


def delist(store: Store, delistings: DataFrame) -> DataFrame:
    """Cascade-delete the entities in `delistings`; return the rows deleted from `STORED_TABLES`."""
    with store.transaction() as txn:
        tables = [*STORED_TABLES, *filter(txn.has, DERIVED_TABLES)]
        splits = cascade_delete(
            txn, delistings, {table: txn.read_traced(table) for table in tables}
        )

        def rewrite_table(table: Table) -> None:
            if table in STORED_TABLES:
                # Record the high-water mark before deleting, so that deleted ids are not reused.
                last_id(txn, table)
            txn.replace(table, splits[table].kept)

        run_concurrently(
            store.spark, [partial(rewrite_table, table) for table in tables]
        )
    return union_with_table_name(
        (table, splits[table].removed) for table in STORED_TABLES
    )


def compact(store: Store, table: Table) -> None:
    """Compact each partition of `table` into one store-managed folder. The data is unchanged."""
    with store.transaction() as txn:
        if (
            table.partitioning
            and txn.has(table)
            and not txn.listings[table.name].exports
        ):
            gather(txn, table, limit=1)
        else:
            txn.rewrite(table, None, lambda df: df)


def maintain(store: Store, delistings: DataFrame, cutoff: datetime) -> DataFrame:
    """Delist, downsample prices before `cutoff`, reclaim space, and report row counts per table.

    Only data written through `store` in this run is reclaimed. Until the folders of earlier runs
    in `Store.unused_folders` are deleted, their rows still count toward `rows_on_disk`.
    """
    counts_by_stage = [row_counts(store.catch_up())]
    delist(store, delistings)
    counts_by_stage.append(row_counts(store))
    downsample_prices(store, cutoff)
    store.free_space()
    return summarize_maintenance(store, *counts_by_stage)
