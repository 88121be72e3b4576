"""Surrogate id generation. A store tracks a high-water mark per table, so ids are never reused."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.errors import SchemaMismatch
from carrydesk.operators.numbering import NumberedRows, number_rows
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Transaction


def reject_supplied_ids(df: DataFrame, table: Table) -> DataFrame:
    """Return `df`, or raise `SchemaMismatch` if it contains the generated id column of `table`."""
    if table.id_column in df.columns:
        raise SchemaMismatch(
            f"{table.name}: {table.id_column} is generated and cannot be supplied"
        )
    return df


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the maximum value of the table's id column in `df`, or 0 if `df` is empty."""
    return df.agg(F.zeroifnull(F.max(table.id_column))).first()[0]


def last_id(draft: Transaction, table: Table) -> int:
    """Return the last id assigned for `table`. Only an externally sourced table needs a scan."""
    if _last_id_key(table) not in draft.marks:
        draft.marks[_last_id_key(table)] = get_max_id(draft.read(table), table)
    return draft.marks[_last_id_key(table)]


def assign_sequential_ids(
    draft: Transaction,
    table: Table,
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_count: int | None = None,
) -> NumberedRows:
    """Assign the next consecutive ids of `table` to the rows of `df`, ordered by `order_by`."""
    numbered = number_rows(
        reject_supplied_ids(df, table),
        order_by,
        table.id_column,
        last_id(draft, table),
        row_count,
    )
    draft.marks[_last_id_key(table)] += numbered.row_count
    return numbered


def _last_id_key(table: Table) -> str:
    return f"last_id/{table.name}"
