"""Helpers to write Python rows as Parquet input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carrydesk.sources.catalog import DELISTINGS, FEED_TARGETS, STORED_TABLES
from carrydesk.sources.schema import Table

INPUT_TABLES = (*STORED_TABLES, *FEED_TARGETS, DELISTINGS)

Rows = Sequence[Sequence[object]]


def write_rows(path: Path, table: Table, rows: Rows) -> None:
    """Write `rows` to a single Parquet file using the schema of `table`."""
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_folder(
    folder: Path, rows_by_table: Mapping[Table, Rows], files_per_table: int = 1
) -> str:
    """Write every input table to `folder`. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        rows = rows_by_table.get(table, [])
        path = folder / f"{table.name}.parquet"
        if files_per_table == 1:
            write_rows(path, table, rows)
            continue
        for part in range(files_per_table):
            write_rows(
                path / f"part-{part}.parquet", table, rows[part::files_per_table]
            )
    return str(folder)
