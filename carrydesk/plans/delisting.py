"""Cascading deletes for delisted exchanges, tokens and markets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.lookup import Lookup
from carrydesk.plans.feeds import with_parent_ids
from carrydesk.sources.catalog import EXCHANGES, MARKETS, TOKENS
from carrydesk.sources.schema import Table
from carrydesk.sources.tables import TableSource


class DeleteResult(NamedTuple):
    """A table's remaining rows and the `row_id` of each deleted row."""

    kept: DataFrame
    removed: DataFrame


def cascade_delete(
    tables: TableSource, requests: DataFrame, dfs_by_table: dict[Table, DataFrame]
) -> dict[Table, DeleteResult]:
    """Split each table into kept rows and deleted ids. `dfs_by_table` must list parents first.

    A row is deleted if it matches a request or any parent is deleted. Deletes never cascade upwards.
    """
    requested_ids = _requested_ids(tables, requests)
    deleted_ids: dict[Table, Lookup] = {}
    results = {}
    for table, df in dfs_by_table.items():
        delete_lookups = [
            _rename_lookup_key(deleted_ids[parent], column)
            for column, parent in table.parents.items()
        ]
        matched_ids = [
            lookup.join(df).select(table.id_column) for lookup in delete_lookups
        ]
        if table in requested_ids:
            deleted_ids[table] = Lookup.computed(
                _union_distinct_ids([*matched_ids, requested_ids[table]]), "row_id"
            )
            delete_lookups, matched_ids = [
                _rename_lookup_key(deleted_ids[table], table.id_column)
            ], [deleted_ids[table].rows]
        for lookup in delete_lookups:
            df = lookup.join(df, "left_anti")
        results[table] = DeleteResult(df, _union_distinct_ids(matched_ids))
    return results


def _requested_ids(tables: TableSource, requests: DataFrame) -> dict[Table, DataFrame]:
    resolved = with_parent_ids(requests, tables, "left")

    def filter_requests(entity: str) -> DataFrame:
        return resolved.filter(F.col("entity") == entity)

    markets = tables.markets.join(
        filter_requests("market"), ["exchange_id", "token_id"], "left_semi"
    )
    return {
        EXCHANGES: filter_requests("exchange")
        .select("exchange_id")
        .dropna()
        .distinct(),
        TOKENS: filter_requests("token").select("token_id").dropna().distinct(),
        MARKETS: markets.select("market_id"),
    }


def _rename_lookup_key(lookup: Lookup, column: str) -> Lookup:
    return Lookup(lookup.rows.toDF(column), [column], lookup.row_count)


def _union_distinct_ids(id_dfs: Sequence[DataFrame]) -> DataFrame:
    ids = reduce(DataFrame.union, id_dfs).toDF("row_id")
    return ids.distinct() if len(id_dfs) > 1 else ids
