"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A small JSON manifest then lists which folders make up
each table, and publishing that file commits the change:

    <location>/commits/0000000007.json
    <location>/market_prices/write=<id>/period=19754/part-*.parquet

A table consists of the rows in its manifest's folders. A write either appends folders or replaces
the folders of selected partitions. A job that stops before committing publishes nothing.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carrydesk.errors import ConcurrentCommit, SchemaMismatch
from carrydesk.sources.catalog import FEED_TARGETS, LATEST_PRICES, STORED_TABLES
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.schema import Table
from carrydesk.sources.tables import CsvExport, Export, TableSource

_LINEAGE_TABLES = (*FEED_TARGETS.values(), LATEST_PRICES)


@dataclass
class TableManifest:
    """A table's schema, its data folders, and any external `exports` it was initialised from."""

    schema: dict[str, Any]
    description: str
    exports: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)


class StoreView(TableSource):
    """A snapshot of a store's tables as of one commit.

    `marks` holds small metadata values committed with the data, such as the last assigned id or
    the last applied micro-batch.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._files = HadoopFileSystem(spark, self.location)
        self.version = 0
        self.listings: dict[str, TableManifest] = {}
        self.marks: dict[str, Any] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists. A missing table reads as empty."""
        return table.name in self.listings

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        return self.read_traced(table, periods).select(*table.columns)

    def read_traced(
        self, table: Table, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include the `line_id` lineage column for tables loaded from a feed."""
        manifest = self._listing(table)
        selected_folders = [
            name
            for name in manifest.folders
            if periods is None or _parse_period(name) in periods
        ]
        stored_df = self._scan(table, selected_folders)
        if not manifest.exports:
            return stored_df
        export_df = self.spark.read.schema(_file_schema(table)).parquet(
            *manifest.exports
        )
        return stored_df.union(table.within(export_df, periods))

    def read_fed(self, table: Table) -> DataFrame:
        """Read only the rows ingested from a feed. Exports contain none and are skipped."""
        return self._scan(table, self._listing(table).folders).dropna(subset="line_id")

    def read_every_file(self, table: Table) -> DataFrame:
        """Read all of the store's files for `table`, including those not in the manifest."""
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        root = f"{self.location}/{table.name}"
        return (
            reader.parquet(root) if self._files.exists(root) else self._scan(table, [])
        )

    def folder_periods(self, table: Table) -> list[int]:
        """Return the period of each folder of a partitioned table."""
        return [_parse_period(folder) for folder in self._listing(table).folders]

    def recorded_schema(self, name: str) -> StructType:
        """Return the schema that the named table was created with."""
        return StructType.fromJson(self.listings[name].schema)

    def _listing(self, table: Table) -> TableManifest:
        declared = _empty_manifest(table)
        manifest = self.listings.get(table.name, declared)
        if manifest.schema != declared.schema:
            raise SchemaMismatch(f"{table.name} was created with other columns")
        return manifest

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = _file_schema(table)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        root = f"{self.location}/{table.name}"
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        df = reader.option("basePath", root).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )
        return df.select(*schema.names)

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}.json"

    def _load(self, version: int) -> None:
        if version > 0:
            commit = json.loads(self._files.read_text(self._commit_path(version)))
            self.listings = {
                name: TableManifest(**entry) for name, entry in commit["tables"].items()
            }
            self.marks = commit["marks"]
            self.version = version


class Transaction(StoreView):
    """A set of uncommitted changes. Reads through the transaction see its own writes.

    Threads may share a transaction as long as they do not write to the same table concurrently.
    """

    def __init__(self, spark: SparkSession, location: str, version: int) -> None:
        super().__init__(spark, location)
        self._load(version)
        self.made: list[str] = []

    def create(self, table: Table) -> None:
        """Create `table` as an empty table, replacing any existing contents."""
        self.listings[table.name] = _empty_manifest(table)

    def drop_all(self) -> None:
        """Drop all tables and clear the metadata in `marks`."""
        self.listings.clear()
        self.marks.clear()

    def adopt(self, table: Table, export: Export) -> None:
        """Initialise `table` from exported Parquet files, which are read in place, not copied."""
        if isinstance(export, CsvExport):
            raise TypeError("CSV files cannot be read in place; import them instead")
        self.create(table)
        path = HadoopFileSystem(self.spark, export.location).qualified(
            export.path(table)
        )
        self.listings[table.name].exports.append(path)

    def add(self, table: Table, rows: DataFrame) -> list[str]:
        """Append `rows`, assumed to be new, and return the written folders, one per partition."""
        manifest = self.listings.setdefault(table.name, self._listing(table))
        root = f"{self.location}/{table.name}"
        folder = f"write={uuid.uuid4().hex}"
        self.made.append(path := f"{root}/{folder}")
        _prepare_for_write(table, rows).write.parquet(
            path, partitionBy=table.partitioning and "period"
        )
        folders = [folder]
        if table.partitioning:
            folders = [f"{folder}/{name}" for name in self._files.names(path)]
            self.made += [f"{root}/{name}" for name in folders]
        manifest.folders += folders
        return folders

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like `add`, but return the rows as written."""
        return self._scan(table, self.add(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, which may derive from it, and return them as written."""
        self.create(table)
        return self.append(table, rows)

    def rewrite(
        self,
        table: Table,
        periods: Collection[int] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows in `periods` with the result of applying `transform` to them.

        Output rows may fall in any partition, and no other partitions are read. However,
        `transform` receives the whole table if `periods` is None, or on the first rewrite of a
        table backed by an export, since export files cannot be partially overwritten.
        """
        manifest = self._listing(table)
        if manifest.exports:
            periods = None
        transformed_df = transform(self.read_traced(table, periods))
        self.create(table)
        if periods is not None:
            retained_folders = (
                folder
                for folder in manifest.folders
                if _parse_period(folder) not in periods
            )
            self.listings[table.name].folders += retained_folders
        self.add(table, transformed_df)

    def unite(self, table: Table, periods: Collection[int]) -> None:
        """Compact each partition in `periods` into a single folder. Exports are left unchanged."""
        manifest = self.listings[table.name]
        folders_to_compact = [
            folder for folder in manifest.folders if _parse_period(folder) in periods
        ]
        manifest.folders = [
            folder
            for folder in manifest.folders
            if _parse_period(folder) not in periods
        ]
        self.add(table, self._scan(table, folders_to_compact))


class Store(StoreView):
    """A store opened at its latest commit. Intended for one writer at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        # Maps each folder written by this instance to the last commit known to reference it.
        self._made: dict[str, int] = {}
        self.catch_up()

    @classmethod
    def starting_as(
        cls, export: Export, location: str, tables: Iterable[Table] = STORED_TABLES
    ) -> Store:
        """Create a store with `tables` initialised from `export`, which is never modified."""
        store = cls(export.spark, location)
        with store.transaction() as txn:
            txn.drop_all()
            for table in tables:
                txn.adopt(table, export)
        return store

    def catch_up(self) -> Self:
        """Refresh to the latest commit. Versions have no gaps, so exponential search finds it."""

        def is_missing(offset: int) -> bool:
            return not self._files.exists(self._commit_path(self.version + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if new_commit_count := bisect_left(range(1, upper_bound), True, key=is_missing):
            self._load(self.version + new_commit_count)
            self._made |= dict.fromkeys(
                self._made.keys() & self._used_folders(), self.version
            )
        return self

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an error."""
        txn = Transaction(self.spark, self.location, self.catch_up().version)
        try:
            yield txn
        finally:
            self._made |= dict.fromkeys(txn.made, txn.version - 1)
        tables = {name: asdict(manifest) for name, manifest in txn.listings.items()}
        commit = json.dumps({"tables": tables, "marks": txn.marks}, indent=1)
        if not self._files.publish_text(self._commit_path(txn.version + 1), commit):
            raise ConcurrentCommit(
                f"{self.location} changed during this job; run it again"
            )
        self.catch_up()

    def free_space(self, keep_commits: int = 0) -> None:
        """Delete folders written by this instance that are no longer referenced.

        The `keep_commits` commits before the latest remain readable. Exports and folders written
        by earlier runs are never deleted; use `unused_folders` to find leftovers from those runs.
        """
        min_retained_version = self.catch_up().version - keep_commits
        for folder, last_used_version in list(self._made.items()):
            if last_used_version < min_retained_version:
                self._files.delete(folder)
                del self._made[folder]

    def unused_folders(self) -> list[str]:
        """Return the data folders that the latest commit does not reference.

        They can be deleted once no job is running and no reader is on an older commit.
        """

        def list_children(folders: Iterable[str], prefix: str) -> list[str]:
            entries = (
                (folder, name)
                for folder in folders
                for name in self._files.names(folder)
            )
            return [
                f"{folder}/{name}"
                for folder, name in entries
                if name.startswith(prefix)
            ]

        used_folders = self.catch_up()._used_folders()
        write_folders = list_children(list_children([self.location], ""), "write=")
        return sorted(
            {
                *write_folders,
                *list_children(used_folders.intersection(write_folders), "period="),
            }
            - used_folders
        )

    def _used_folders(self) -> set[str]:
        """Return the folders referenced by the manifests, plus their parent `write=` folders."""
        return {
            f"{self.location}/{name}/{relative_path}"
            for name, manifest in self.listings.items()
            for folder in manifest.folders
            for relative_path in (folder, folder.partition("/")[0])
        }


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open `location` as a store if it has any commits, otherwise as a Parquet export."""
    store = Store(spark, location)
    return store if store.version else Export(spark, location)


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _prepare_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Cast `rows` to the file schema, then add `period`, rebalance and sort as configured."""
    schema = _file_schema(table)
    if "line_id" in schema.names and "line_id" not in rows.columns:
        rows = rows.withColumn("line_id", F.lit(None))
    rows = rows.select(*(F.col(column.name).cast(column.dataType) for column in schema))
    if table.partitioning:
        rows = rows.withColumn("period", table.partitioning.of_row())
    if table.file_order:
        rows = rows.hint("rebalance", "period").sortWithinPartitions(
            "period", *table.file_order
        )
    return rows


def _empty_manifest(table: Table) -> TableManifest:
    columns = [
        StructField(column.name, column.type, not column.required)
        for column in table.fields
    ]
    return TableManifest(StructType(columns).jsonValue(), table.description)


def _file_schema(table: Table) -> StructType:
    return (
        table.schema.add("line_id", "long")
        if table in _LINEAGE_TABLES
        else table.schema
    )
