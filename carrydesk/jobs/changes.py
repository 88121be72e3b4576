"""Copy-on-write changes to stored rows, applied by rewriting the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Transaction

# Each append adds a folder. Jobs that append often compact a partition once it exceeds this limit.
FOLDERS_PER_PERIOD = 8


def upsert(
    draft: Transaction,
    table: Table,
    updates_df: DataFrame,
    replaced_keys: Lookup,
    periods: Collection[int] | None,
) -> None:
    """Replace the stored rows matching `replaced_keys`, located in `periods`, with `updates_df`."""

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        return _exclude_replaced_rows(existing_df, replaced_keys).unionByName(
            updates_df.select(*existing_df.columns)
        )

    draft.rewrite(table, periods, apply_updates)
    gather(draft, table)


def _exclude_replaced_rows(existing_df: DataFrame, replaced_keys: Lookup) -> DataFrame:
    """Anti-join on `replaced_keys`. Most rows are unchanged, so shuffle only candidate matches."""
    if replaced_keys.is_small:
        return replaced_keys.join(existing_df, "left_anti")
    flagged_df = replaced_keys.sieve(existing_df, "is_suspect")
    is_candidate = F.col("is_suspect")
    unmatched_df = replaced_keys.join(flagged_df.filter(is_candidate), "left_anti")
    return unmatched_df.unionByName(flagged_df.filter(~is_candidate)).drop("is_suspect")


def build_key_lookup(table: Table, df: DataFrame, row_count: int) -> Lookup:
    """Build a lookup of the `row_count` row keys in `df`, which should be cheap to re-read."""
    return Lookup(
        df.select(*table.row_key), table.row_key, row_count, FactTableHint.ONE_PER_KEY
    )


def gather(draft: Transaction, table: Table, limit: int = FOLDERS_PER_PERIOD) -> None:
    """Compact each partition with more than `limit` folders into one. The data is unchanged."""
    folder_counts = Counter(draft.folder_periods(table) if table.partitioning else ())
    if fragmented_periods := {
        period for period, count in folder_counts.items() if count > limit
    }:
        draft.unite(table, fragmented_periods)
