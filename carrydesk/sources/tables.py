"""The interface for reading tables, with implementations for Parquet and CSV exports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.sources import catalog
from carrydesk.sources.partitions import OPEN_PERIOD
from carrydesk.sources.schema import Table


class TableSource(ABC):
    """Base class for sources that read tables with their declared schemas."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    @abstractmethod
    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read `table`, optionally limited to the partitions in `periods`."""

    def has(self, table: Table) -> bool:
        """Return whether this source contains `table`. Always true for the six stored tables."""
        return table in catalog.STORED_TABLES

    def catch_up(self) -> Self:
        """Return an up-to-date view of this source, so long-running readers see new changes."""
        return self

    def create_views(self) -> None:
        """Register the six stored tables as temp views under their plural and singular names."""
        for table in catalog.STORED_TABLES:
            singular = table.name.replace("ies", "y").removesuffix("s")
            for name in (table.name, singular):
                self.read(table).createOrReplaceTempView(name)

    @property
    def exchanges(self) -> DataFrame:
        """Trading venues."""
        return self.read(catalog.EXCHANGES)

    @property
    def tokens(self) -> DataFrame:
        """Traded assets."""
        return self.read(catalog.TOKENS)

    @property
    def markets(self) -> DataFrame:
        """Listings of a token on an exchange."""
        return self.read(catalog.MARKETS)

    @property
    def rates(self) -> DataFrame:
        """The versioned funding rate history."""
        return self.read(catalog.RATES)

    @property
    def open_rates(self) -> DataFrame:
        """Current or open-ended rate versions. A store keeps them in a separate partition."""
        return self.read(catalog.RATES, [OPEN_PERIOD])

    @property
    def prices(self) -> DataFrame:
        """The price tick history."""
        return self.read(catalog.PRICES)

    @property
    def opportunities(self) -> DataFrame:
        """The archive of profitable pairs."""
        return self.read(catalog.OPPORTUNITIES)


class Export(TableSource):
    """A read-only folder in which each table or feed is a file or folder `<name>.parquet`."""

    def path(self, table: Table) -> str:
        """Return the path to the data for `table`."""
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return table.within(df, periods)

    def as_delivered(self, table: Table) -> DataFrame:
        """Read `table` with the schema found in its files, for callers that validate it."""
        return self.spark.read.parquet(self.path(table))

    def checked(self, table: Table) -> DataFrame:
        """Like `read`, but validate the schema, so a missing column raises instead of being null."""
        return table.require_columns(self.as_delivered(table)).select(*table.columns)


class CsvExport(Export):
    """A folder of `<name>.csv` files with a header row, as exported from a database.

    An empty field is null and `""` is an empty string. A value that cannot be cast to its declared
    type fails the job, provided the session keeps Spark's default ANSI mode.
    """

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.csv"

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        df = self.checked(table)
        return table.within(df, periods)

    def as_delivered(self, table: Table) -> DataFrame:
        # Only text columns can contain newlines. Other files skip multiLine to stay splittable.
        has_text = any(column.type == catalog.TEXT for column in table.fields)
        df = self.spark.read.csv(
            self.path(table),
            header=True,
            escape='"',
            nullValue="\0",
            multiLine=has_text,
        )
        present_fields = (
            column for column in table.fields if column.name in df.columns
        )
        return df.withColumns(
            {
                column.name: F.col(column.name).cast(column.type)
                for column in present_fields
            }
        )
