"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: an interrupted overwrite loses rows, and a failed append can
leave partial data. Every write therefore goes to a new folder, and a small versioned manifest
lists the folders that make up each table. Publishing the next manifest commits the transaction.

    <root>/_versions/0000000007.json
    <root>/<table>/<write id>/period=2024-11-01/*.parquet

Data files are never modified or deleted, so a reader's snapshot stays consistent indefinitely.
Only one writer at a time is supported; a commit fails if another writer has committed first.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, trunc

from hazeworks.operators.joins import is_broadcastable, join_null_safe
from hazeworks.schemas import Table
from hazeworks.session import run_concurrently
from hazeworks.sources.files import SharedPath

Period = Literal["day", "week", "month"]

_PARTITION_COLUMN = "period"
_UNPARTITIONED = "all"


class Snapshot:
    """A point-in-time view of a warehouse's tables and job progress metadata (`notes`)."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        self.spark = spark
        self.notes: dict[str, Any] = state["notes"]
        self._root = root
        self._period: Period = state["period"]
        self._tables: dict[str, Any] = state["tables"]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(
        self, table: Table | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            raise FileNotFoundError(f"No table {name} in the warehouse {self._root}")
        partition_folders = self._tables[name]["folders"]
        selected = partition_folders if partitions is None else partitions
        return self._scan(
            name,
            [
                folder
                for partition in selected
                for folder in partition_folders.get(partition, [])
            ],
        )

    def partition(self, table: Table) -> Column:
        """Return the partition expression for `table`: each row's period start date as a string."""
        if table.dated_by is None:
            return lit(_UNPARTITIONED)
        date = expr(table.dated_by)
        return (date if self._period == "day" else trunc(date, self._period)).cast(
            "string"
        )

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. The date range bounds the result size."""
        return [row[0] for row in df.select(self.partition(table)).distinct().collect()]

    def folders(self, *table_names: str) -> set[str]:
        """Return the root-relative folders used by the given tables (all tables by default)."""
        tables = [self._tables[name] for name in table_names or self._tables]
        return {
            path
            for table in tables
            for paths in table["folders"].values()
            for path in paths
        }

    def create_views(self) -> None:
        """Register each table in this snapshot as a temporary view with the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        stored_table = Table(name, self._tables[name]["columns"])
        if not folders:
            return stored_table.empty(self.spark)
        paths = [f"{self._root}/{folder}" for folder in folders]
        return self.spark.read.schema(stored_table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes and hides them from others until commit.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        super().__init__(spark, root, state)
        self._inherited_folders = self.folders()

    def create(self, table: Table) -> None:
        """Create a table if it does not exist."""
        self._tables.setdefault(
            table.name, {"columns": dict(table.columns), "folders": {}}
        )

    def add_column(self, table: Table, name: str) -> None:
        """Add a declared column to the stored schema if missing. It is null for existing rows."""
        self._tables[table.name]["columns"].setdefault(name, table.columns[name])

    def order(self, table: Table) -> list[Column]:
        """Return the expressions that define the table's storage sort order."""
        period = [] if table.dated_by is None else [self.partition(table)]
        return [*period, *map(col, table.sorted_by)]

    def append(self, table: Table, df: DataFrame, in_order: bool = False) -> None:
        """Append rows, matching columns by name. Set `in_order` to skip range partitioning."""
        self._replace(table, [], df if in_order else self._sorted(table, df))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace a table's data and schema."""
        self._tables.pop(table.name, None)
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        `df` must have unique keys. It is evaluated several times, so stage it first.
        """
        self.create(table)
        if partitions := self.partitions_of(table, df):
            self.replace_rows(table, partitions, df.select(*table.key), df)

    def replace_rows(
        self,
        table: Table,
        partitions: Collection[str],
        delete_keys: DataFrame,
        *inserts: DataFrame,
    ) -> None:
        """Delete rows matching the staged `delete_keys` from `partitions` and append `inserts`.

        If the keys are small enough to broadcast, the retained rows are rewritten without a
        shuffle, since they are already sorted.
        """
        self.create(table)
        dfs = [self._sorted(table, df) for df in inserts]
        if self._tables[table.name]["folders"].keys() & set(partitions):
            keys = (
                broadcast(delete_keys) if is_broadcastable(delete_keys) else delete_keys
            )
            retained_df = join_null_safe(
                self.read(table, partitions), keys, delete_keys.columns, "anti"
            )
            dfs.append(
                retained_df
                if is_broadcastable(delete_keys)
                else self._sorted(table, retained_df)
            )
        self._replace(table, partitions, *dfs)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Truncate `partitions` and append `df`, whose rows may belong to any partition."""
        self._replace(table, partitions, self._sorted(table, df))

    def read_written(self, table: Table) -> DataFrame:
        """Read back the rows this transaction wrote to `table`, for validation before commit."""
        return self._scan(
            table.name, sorted(self.folders(table.name) - self._inherited_folders)
        )

    def _sorted(self, table: Table, df: DataFrame) -> DataFrame:
        """Range-partition `df` by the table's sort order.

        This spreads a large partition evenly across tasks and gives each file a narrow min/max
        range, which enables data skipping in filtered scans.
        """
        sort_columns = self.order(table)
        return df.repartitionByRange(*sort_columns) if sort_columns else df

    def _replace(
        self, table: Table, partitions: Collection[str], *dfs: DataFrame
    ) -> None:
        self.create(table)
        metadata = self._tables[table.name]
        stored_table = replace(table, columns=metadata["columns"])
        written_folders = run_concurrently(
            self.spark, *(partial(self._write, stored_table, df) for df in dfs)
        )
        for partition in partitions:
            metadata["folders"].pop(partition, None)
        for folders in written_folders:
            for partition, folder in folders.items():
                metadata["folders"].setdefault(partition, []).append(folder)

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder without shuffling and return a partition-to-folder mapping."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = f"{self._root}/{folder}"
        df = table.conform(df)
        if table.dated_by is None:
            in_order = (
                df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
            )
            in_order.write.parquet(path)
            return {_UNPARTITIONED: folder}
        (
            df.withColumn(_PARTITION_COLUMN, self.partition(table))
            .sortWithinPartitions(_PARTITION_COLUMN, *table.sorted_by)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(path)
        )
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in sorted(SharedPath(self.spark, path).children())
            if name.startswith(prefix)
        }


class Warehouse:
    """A collection of versioned tables under one root folder.

    Dated tables are partitioned by `period`, which cannot change after the first commit. Updates
    rewrite whole partitions, so use days for a large sensor network and months for a small one.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = "month"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._period = period
        self._versions = SharedPath(spark, f"{self.root}/_versions")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.root, self._latest()[1])

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        version, state = self._latest()
        original_manifest = json.dumps(state)
        yield Transaction(self.spark, self.root, state)
        updated_manifest = json.dumps(state)
        if updated_manifest != original_manifest:
            pending_path = self._versions / f"{uuid.uuid4().hex}.pending"
            pending_path.write_text(updated_manifest)
            pending_path.rename(self._versions / f"{version + 1:010d}.json")

    def _latest(self) -> tuple[int, dict[str, Any]]:
        name = self._versions.last_child("*.json")
        if name is None:
            return 0, {"period": self._period, "tables": {}, "notes": {}}
        return int(name.removesuffix(".json")), json.loads(
            (self._versions / name).read_text()
        )
