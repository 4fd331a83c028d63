"""A namespace of versioned Parquet tables that are replaced atomically."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.operators.columns import quoted
from farebox.sinks import filesystem
from farebox.sinks.commits import (
    CSV_OPTIONS,
    CommitStore,
    number_of,
    make_sortable_name,
)
from farebox.sinks.scratch import run_concurrently, new_scratch_path, unique_suffix

_VERSION_MARK = "__v"


class TableNotFoundError(LookupError):
    """Raised when a requested table has never been published in the database."""


class Partitioned(NamedTuple):
    """A DataFrame and the columns (``by``) used to partition it on write."""

    rows: DataFrame
    by: Sequence[str]


@dataclass(frozen=True)
class StoredTable:
    """A committed, immutable version of a table."""

    path: str
    rows: DataFrame
    partition_by: Sequence[str] = ()

    @classmethod
    def write(
        cls,
        store: CommitStore,
        df: DataFrame | Partitioned,
        commit_id: int | None = None,
    ) -> StoredTable:
        """Write a DataFrame as a new commit."""
        output_df, partition_by = df if isinstance(df, Partitioned) else (df, ())
        return cls.open(
            store.spark,
            store.write(output_df, commit_id, partition_by),
            output_df.schema,
            partition_by,
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Load an existing table version."""
        df = spark.read.schema(schema).parquet(path)
        # Restore the column order, since the reader moves partition columns to the end.
        return cls(
            path,
            df.selectExpr(*map(quoted, schema.names)) if partition_by else df,
            partition_by,
        )

    @cached_property
    def row_count(self) -> int:
        """The number of rows written, read back from the Parquet footers."""
        return self.rows.count()


class Database:
    """The tables in the catalog namespace ``name``, stored under the directory ``root``.

    New data is always written to a new directory. Publishing then adds a small *release* manifest listing
    the new directory of each table in the release. Earlier versions stay readable, so running queries are
    unaffected and a job can read the table it is replacing.

    Each version is registered as an external table, and the table name is a view over the current version.
    Altering a view is atomic even if the schema changes, so the name always resolves. If a job stops after
    updating only some of the views, ``repair_catalog`` completes the release.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name = spark, name
        # The catalog would resolve a relative path against its own directory, not the working directory.
        self.root = (
            root if root.startswith("/") else filesystem.qualify_path(spark, root)
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Return a new, empty database in the shared scratch directory, for jobs run without a target."""
        return cls(
            spark, f"{prefix}_{unique_suffix()}", new_scratch_path(spark, prefix)
        )

    def folder(self, name: str) -> str:
        """Return the storage directory of a table or export."""
        return f"{self.root}/{name}"

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def stage(self, table: str, df: DataFrame | Partitioned) -> StoredTable:
        """Write a new version of a table without publishing it."""
        return StoredTable.write(CommitStore(self.spark, self.folder(table)), df)

    def stage_all(self, **dfs: DataFrame | Partitioned) -> dict[str, StoredTable]:
        """Stage multiple tables concurrently."""
        write_tasks = [partial(self.stage, table, df) for table, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, *write_tasks)))

    def publish(self, tables: Mapping[str, StoredTable]) -> None:
        """Publish staged tables in a single release, creating the namespace if it does not exist."""
        for table in tables:
            if self._kind(table) == "MANAGED":
                raise ValueError(
                    f"{self.qualified(table)} is not an external table; replacing it would destroy it"
                )
        release_name = make_sortable_name(
            max(map(number_of, self._releases()), default=0) + 1
        )
        manifest = {
            table: {
                "path": stored.path,
                "schema": stored.rows.schema.jsonValue(),
                "partition_by": list(stored.partition_by),
                "version": f"{table}{_VERSION_MARK}{release_name.lstrip('0').replace('-', '_')}",
            }
            for table, stored in tables.items()
        }
        filesystem.write_text(
            self.spark,
            f"{self.root}/_releases/{release_name}.json",
            json.dumps(manifest),
        )
        self.repair_catalog()

    def repair_catalog(self) -> None:
        """Apply all pending or partially applied releases to the catalog."""
        applied = set(
            map(
                posixpath.basename,
                filesystem.glob(self.spark, self.root, "_switched/*"),
            )
        )
        pending = [
            release
            for release in self._releases()
            if posixpath.basename(release) not in applied
        ]
        if not pending:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {_sql_literal(self.root)}"
        )
        entries = {
            table: entry
            for release in pending
            for table, entry in self._read_release(release).items()
        }
        # Register all versions first to minimize the delay between the view updates.
        run_concurrently(
            self.spark, *[partial(self._register, entry) for entry in entries.values()]
        )
        run_concurrently(
            self.spark,
            *[partial(self._switch, table, entry) for table, entry in entries.items()],
        )
        for release in pending:
            filesystem.make_folder(
                self.spark, f"{self.root}/_switched/{posixpath.basename(release)}"
            )

    def replace_table(self, table: str, df: DataFrame | Partitioned) -> StoredTable:
        """Replace a table's schema and data."""
        stored = self.stage(table, df)
        self.publish({table: stored})
        return stored

    def replace_tables(self, **dfs: DataFrame | Partitioned) -> dict[str, StoredTable]:
        """Replace multiple tables in a single release."""
        stored = self.stage_all(**dfs)
        self.publish(stored)
        return stored

    def split_into_tables(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, StoredTable]:
        """Replace multiple tables in one pass, routing each row to the table named by ``target_table``."""
        store = CommitStore(self.spark, self.folder("+".join(columns_by_table)))
        commit_dir = store.write(
            df.withColumn("route_", target_table), partition_by=["route_"]
        )
        stored = {}
        for table, columns in columns_by_table.items():
            path = f"{commit_dir}/route_={table}"
            filesystem.make_folder(self.spark, path)
            stored[table] = StoredTable.open(
                self.spark, path, StructType([df.schema[name] for name in columns])
            )
        self.publish(stored)
        return stored

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a non-materialized catalog view and return it."""
        self._define_view(view, query)
        return self.spark.table(self.qualified(view))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write CSV files with headers and return their directory. File names follow the DataFrame's row order."""
        return CommitStore(self.spark, self.folder(name)).write(
            df, file_format="csv", **CSV_OPTIONS
        )

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the tables' current versions, without using the catalog."""
        current = self._current(names)
        if missing := sorted(set(names).difference(current)):
            raise TableNotFoundError(f"Not found in {self.name}: {', '.join(missing)}")
        return {name: self._open(current[name]).rows for name in names}

    def table(self, name: str) -> DataFrame:
        """Return the current version of a table."""
        return self.tables(name)[name]

    def has_table(self, name: str) -> bool:
        """Return whether a table has ever been published."""
        return name in self._current([name])

    def current_version(self, table: str) -> str:
        """Return the qualified name of the external table that backs a table's view and stores its statistics."""
        return self.qualified(self._current([table])[table]["version"])

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded table versions for a retention job to remove."""
        published_paths, current_paths = set(), {}
        for release in self._releases():
            paths = {
                table: entry["path"]
                for table, entry in self._read_release(release).items()
            }
            published_paths.update(paths.values())
            current_paths.update(paths)
        return sorted(published_paths.difference(current_paths.values()))

    def _read_release(self, path: str) -> dict[str, dict]:
        return json.loads(filesystem.read_text(self.spark, path))

    def _releases(self) -> list[str]:
        return filesystem.glob(self.spark, self.root, "_releases/*.json")

    def _current(self, names: Sequence[str]) -> dict[str, dict]:
        current: dict[str, dict] = {}
        releases = self._releases()
        while releases and not set(names) <= set(current):
            current = self._read_release(releases.pop()) | current
        return current

    def _open(self, entry: dict) -> StoredTable:
        return StoredTable.open(
            self.spark,
            entry["path"],
            StructType.fromJson(entry["schema"]),
            entry["partition_by"],
        )

    def _kind(self, table: str) -> str | None:
        name = self.qualified(table)
        return (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )

    def _register(self, entry: dict) -> None:
        table = self.qualified(entry["version"])
        columns = StructType.fromJson(entry["schema"]).toDDL()
        clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, entry['partition_by']))})"
            if entry["partition_by"]
            else ""
        )
        location = _sql_literal(entry["path"])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {clause} LOCATION {location}"
        )
        if clause:
            self.spark.catalog.recoverPartitions(table)

    def _switch(self, table: str, entry: dict) -> None:
        columns = ", ".join(
            quoted(field["name"]) for field in entry["schema"]["fields"]
        )
        if self._define_view(
            table, f"SELECT {columns} FROM {self.qualified(entry['version'])}"
        ):
            # Dropping an external table keeps its files, so running queries are unaffected.
            version_pattern = _sql_literal(f"{table}{_VERSION_MARK}*")
            for row in self.spark.sql(
                f"SHOW TABLES IN {quoted(self.name)} LIKE {version_pattern}"
            ).collect():
                if (
                    row.tableName != entry["version"].lower()
                    and self._kind(row.tableName) == "EXTERNAL"
                ):
                    self.spark.sql(f"DROP TABLE {self.qualified(row.tableName)}")

    def _define_view(self, view: str, query: str) -> bool:
        """Create or alter a view and return whether it existed. Avoids ``CREATE OR REPLACE``, which drops it first."""
        table_type = self._kind(view)
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(view)}")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {self.qualified(view)} AS {query}"
        )
        return table_type == "VIEW"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
