"""Helpers to collect results as Python values and compare them with DuckDB reference results."""

from __future__ import annotations

import importlib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import INPUT_TABLES


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL for `query` from its companion `_sql` module, or None if undefined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run `statement` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows in order as dictionaries, with timestamps in UTC."""
    return _to_normalized_arrow(data).to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples of `columns` (all columns by default)."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(data)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats get a small tolerance."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    float_columns = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    actual_exact = actual.drop_columns(float_columns)
    expected_exact = expected.drop_columns(float_columns)
    if not actual_exact.equals(expected_exact):
        assert actual_exact.to_pylist() == expected_exact.to_pylist()
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_timestamp = pa.timestamp("us", "UTC")
    types = (
        utc_timestamp if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))
