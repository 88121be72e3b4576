"""Row-level validation expressions built from a table's declared constraints."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from carrydesk.sources.schema import Field, Table


def coerce_to_field(field: Field) -> Column:
    """Coerce an input value to its field definition where this is safe.

    Decimals are rounded to the column's scale, with ties away from zero, and strings are truncated
    to their maximum length if the excess is only spaces. Values that still do not fit are left for
    `column_violation_conditions` to flag.
    """
    value = F.col(field.name)
    if isinstance(field.type, DecimalType):
        return F.round(value, field.type.scale)
    if field.max_length is not None:
        fits_when_trimmed = F.length(F.rtrim(value)) <= field.max_length
        return F.when(
            fits_when_trimmed, F.substring(value, 1, field.max_length)
        ).otherwise(value)
    return value


def column_violation_conditions(
    table: Table, columns: Collection[str]
) -> dict[tuple[str, str], Column]:
    """Return conditions that flag invalid coerced values, keyed by column and violation type."""
    conditions = {}
    for field in table.fields:
        if field.name not in columns:
            continue
        value = F.col(field.name)
        if field.required:
            conditions[field.name, "missing"] = value.isNull()
        if field.max_length is not None:
            conditions[field.name, "too_long"] = F.length(value) > field.max_length
        if isinstance(field.type, DecimalType):
            integer_digits = field.type.precision - field.type.scale
            conditions[field.name, "overflow"] = F.abs(value) >= 10**integer_digits
    return conditions


def check_violation_conditions(table: Table) -> dict[str, Column]:
    """Return one condition per check constraint that is true when a coerced row violates it."""
    return {name: ~F.expr(condition) for name, condition in table.checks.items()}


def row_violation_conditions(
    table: Table, columns: Collection[str]
) -> dict[str, Column]:
    """Return all column and check violation conditions, keyed by names such as `price_missing`."""
    by_column = column_violation_conditions(table, columns)
    return {
        "_".join(key): condition for key, condition in by_column.items()
    } | check_violation_conditions(table)
