"""Schema inventories, row counts and control totals for reconciling two copies of the tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.plans.audits import union_with_table_name
from carrydesk.sources.catalog import OPPORTUNITIES, PRICES, RATES, STORED_TABLES
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.schema import Table
from carrydesk.sources.store import StoreView
from carrydesk.sources.tables import TableSource

_CONTROL_TOTAL_COLUMNS = {
    RATES: "rate_value",
    PRICES: "price",
    OPPORTUNITIES: "expected_profit_pct",
}


def column_inventory(store: StoreView) -> DataFrame:
    """List every column in the recorded schemas of the six stored tables, with table row counts."""
    columns = create_literal_df(
        store.spark,
        [
            (
                table.name,
                column.name,
                position,
                column.dataType.simpleString(),
                not column.nullable,
            )
            for table in STORED_TABLES
            for position, column in enumerate(store.recorded_schema(table.name), 1)
        ],
        "table_name string, column_name string, column_position int, data_type string,"
        " is_required boolean",
    )
    row_count = F.count("*").alias("row_count")
    counts = union_with_table_name(
        (table, store.read(table).agg(row_count)) for table in STORED_TABLES
    )
    return columns.join(counts, "table_name")


def control_totals(tables: TableSource) -> DataFrame:
    """Compute the row count, id range, exact id sum and value sum of each stored table."""
    return union_with_table_name(
        (table, _table_control_totals(tables.read(table), table))
        for table in STORED_TABLES
    )


def row_counts(tables: TableSource) -> dict[str, int]:
    """Return the row count of each stored table."""
    counts = union_with_table_name(
        (table, tables.read(table).agg(F.count("*"))) for table in STORED_TABLES
    )
    return dict(counts.collect())


def summarize_maintenance(
    store: StoreView,
    counts_before: Mapping[str, int],
    counts_after_delisting: Mapping[str, int],
) -> DataFrame:
    """Summarize how many rows delisting and downsampling removed from each table."""
    delisting_counts = create_literal_df(
        store.spark,
        [
            (
                name,
                counts_before[name],
                counts_before[name] - counts_after_delisting[name],
            )
            for name in counts_before
        ],
        "table_name string, rows_before bigint, delisted_count bigint",
    )
    rows_on_disk = F.count("*").alias("rows_on_disk")
    disk_counts = union_with_table_name(
        (table, store.read_every_file(table).agg(rows_on_disk))
        for table in STORED_TABLES
    )
    return (
        delisting_counts.join(control_totals(store), "table_name")
        .join(disk_counts, "table_name")
        .select(
            *delisting_counts.columns,
            F.expr("rows_before - delisted_count - row_count").alias("thinned_count"),
            F.col("row_count").alias("rows_after"),
            "id_sum",
            "rows_on_disk",
        )
    )


def _table_control_totals(df: DataFrame, table: Table) -> DataFrame:
    row_id = F.col(table.id_column)
    value = (
        F.col(_CONTROL_TOTAL_COLUMNS[table])
        if table in _CONTROL_TOTAL_COLUMNS
        else F.lit(None)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.min(row_id).alias("min_id"),
        F.max(row_id).alias("max_id"),
        F.sum(row_id.cast("decimal(38,0)")).alias("id_sum"),
        F.sum(value.cast("decimal(38,8)")).alias("value_sum"),
    )
