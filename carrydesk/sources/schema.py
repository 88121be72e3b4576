"""Classes for declaring table schemas and constraints."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from carrydesk.errors import SchemaMismatch
from carrydesk.sources.partitions import Partitioning


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when the input omits the column."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint. If `among` is set, it applies only to rows where that flag is true."""

    name: str
    columns: tuple[str, ...]
    among: str | None = None

    def holders(self, df: DataFrame) -> DataFrame:
        """Return the rows subject to this constraint. Rows with a null key column are exempt."""
        filtered_df = df.filter(self.among) if self.among else df
        return filtered_df.dropna(subset=list(self.columns))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns, constraints and file layout.

    Attributes:
        checks: SQL check constraints by name. A row fails only if a check is false; null passes.
        parents: Maps each foreign key column to the table whose first column it references.
        row_key: The key columns used to match rows in an upsert.
        partitioning: The time-based partitioning of the table's files.
        file_order: Sort columns within a partition, so that filters can skip most Parquet pages.
    """

    name: str
    fields: tuple[Field, ...]
    description: str = ""
    unique_keys: tuple[UniqueKey, ...] = ()
    checks: Mapping[str, str] = dataclasses.field(default_factory=dict)
    parents: Mapping[str, Table] = dataclasses.field(default_factory=dict)
    row_key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    file_order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [column.name for column in self.fields]

    @property
    def id_column(self) -> str:
        """The name of the first column, which identifies a stored row or a feed line."""
        return self.fields[0].name

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Parquet cannot enforce `required`, so every column is nullable."""
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    def within(self, df: DataFrame, periods: Collection[int] | None) -> DataFrame:
        """Filter `df` to the given partitions of this table. No filter is applied for None."""
        return df if periods is None else df.filter(self.partitioning.within(periods))

    def require_columns(self, df: DataFrame) -> DataFrame:
        """Validate that `df` has every declared column with its declared type, and return it."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in df.schema
        }
        mismatches = [
            f"{column.name} should be {expected} but is {actual_types.get(column.name, 'missing')}"
            for column in self.fields
            if actual_types.get(column.name) != (expected := column.type.simpleString())
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df
