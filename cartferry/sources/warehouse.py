"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and cannot span tables. Instead,
Spark always writes to a new folder, and a small JSON manifest then lists the paths that make up each
table. Progress markers are stored in the same manifest, so an interrupted load or a replayed micro-batch
neither loses nor duplicates rows. Files are never deleted, and only one writer is supported at a time.

    <location>/_manifests/0000000007.json
    <location>/shop_user/<write id>/part-*.parquet
    <location>/shop_order/<write id>/part=2024-06/part-*.parquet
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.files import Folder
from cartferry.operators.frames import create_empty_df
from cartferry.runtime import ActionPool, new_scratch_folder

log = logging.getLogger(__name__)

# Holds incomplete and superseded text exports.
_EXPORTS_FOLDER = "_exports"
# Holds the copies of source rows that are replayed as streams.
FEEDS_FOLDER = "_feeds"


class StoredTable(NamedTuple):
    """A table's entry in the manifest. Its paths are folders or files, relative to the warehouse location."""

    schema: StructType
    paths: Sequence[str] = ()
    partition_by: str | None = None
    progress: Mapping[str, Any] = {}

    @classmethod
    def from_json(cls, entry: dict) -> StoredTable:
        return cls(**entry | {"schema": StructType.fromJson(entry["schema"])})

    def to_json(self) -> dict:
        return self._asdict() | {"schema": self.schema.jsonValue()}

    def paths_of(self, partitions: Collection[str]) -> list[str]:
        return [
            path
            for path in self.paths
            if unquote(path.split("/")[2].partition("=")[2]) in partitions
        ]


class Warehouse:
    """A snapshot of the tables under one location, loaded on open and updated only by its own commits.

    Without a location, tables are written to scratch space, which is useful for dry runs.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = Folder(spark, str(location or new_scratch_folder(spark)))
        # Streams sharing this instance hold this lock for a whole micro-batch, since they may write to the same table.
        self.turn = threading.Lock()
        self._lock = threading.Lock()
        self._version, self._tables = 0, {}
        if latest_manifest_name := self.root.last_name("_manifests/*.json"):
            manifest = json.loads(
                self.root.read_text(f"_manifests/{latest_manifest_name}")
            )
            self._version = manifest["version"]
            self._tables = {
                name: StoredTable.from_json(entry)
                for name, entry in manifest["tables"].items()
            }

    @property
    def location(self) -> str:
        return self.root.location

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> StoredTable:
        if name not in self:
            raise LookupError(f"no table {name} in {self.location}")
        return self._tables[name]

    def paths(self, name: str) -> list[str]:
        """Return the table's current data paths, for use by external tools."""
        return [self.root.path(path) for path in self.table(name).paths]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the result."""
        return self.scan(self.table(name))

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table. Other partitions are pruned before file listing."""
        table = self.table(name)
        return self.scan(table._replace(paths=table.paths_of(partitions)))

    def scan(self, table: StoredTable) -> DataFrame:
        if not table.paths:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *map(self.root.path, table.paths)
        )

    def progress(self, name: str) -> Mapping[str, Any]:
        """Return the progress markers set by :meth:`Commit.record` since the table was last replaced."""
        return self._tables[name].progress if name in self else {}

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by superseded or incomplete writes and by completed replays.

        They are safe to delete while no job is running. A folder named by a table's ``open_folder`` marker is excluded.
        """
        referenced_paths = (
            path
            for table in self._tables.values()
            for path in (*table.paths, table.progress.get("open_folder"))
        )
        used_folders = {tuple(path.split("/")[:2]) for path in referenced_paths if path}
        all_folders = [
            (name, write_id)
            for name in (*self._tables, _EXPORTS_FOLDER, FEEDS_FOLDER)
            for write_id in self.root.names(f"{name}/*")
        ]
        return [
            self.root.path("/".join(folder))
            for folder in all_folders
            if folder not in used_folders
        ]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block and every write succeed."""
        with ActionPool(self.spark) as pool:
            commit = Commit(self, pool)
            yield commit
        if changed_tables := commit.outcome():
            self._publish(changed_tables)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return the stored rows."""
        with self.commit() as commit:
            commit.replace(name, df)
        return self.read(name)

    def export_text(self, name: str, lines: DataFrame) -> str:
        """Write one text column to the folder ``<location>/<name>``, for tools that cannot read the manifest.

        Any previous export is archived only after the new one is complete. Returns the folder path.
        """
        staging_folder = f"{_EXPORTS_FOLDER}/{uuid4().hex}"
        lines.write.text(self.root.path(staging_folder))
        if self.root.exists(name):
            self.root.move(name, f"{_EXPORTS_FOLDER}/{uuid4().hex}")
        self.root.move(staging_folder, name)
        return self.root.path(name)

    def _publish(self, changed_tables: dict[str, StoredTable]) -> None:
        with self._lock:
            version = self._version + 1
            tables = self._tables | changed_tables
            entries = {name: table.to_json() for name, table in tables.items()}
            manifest = json.dumps({"version": version, "tables": entries})
            try:
                self.root.create_text(f"_manifests/{version:010d}.json", manifest)
            except FileExistsError as error:
                raise RuntimeError(
                    f"nothing published: another writer changed {self.location}"
                ) from error
            self._version, self._tables = version, tables


class Commit:
    """Staged changes, invisible to other readers until published. Writes start immediately and run concurrently."""

    def __init__(self, target: Warehouse, pool: ActionPool):
        self.target = target
        self._pool = pool
        self._tables: dict[str, StoredTable] = {}
        self._writes: dict[str, list[Future[list[str]]]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self.target

    def table(self, name: str) -> StoredTable:
        """Return the table's entry with staged changes applied, excluding the paths of this commit's writes."""
        return self._tables.get(name) or self.target.table(name)

    def create_empty(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create or reset a table with no rows. ``partition_by`` must be a string column that is never null or empty."""
        self._tables[name], self._writes[name] = (
            StoredTable(schema.toNullable(), partition_by=partition_by),
            [],
        )

    def truncate(self, name: str) -> None:
        """Remove all rows and keep the schema."""
        self._tables[name], self._writes[name] = self.table(name)._replace(paths=()), []

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace a table, including its schema and progress markers."""
        self.create_empty(name, df.schema, partition_by)
        self.append(name, df)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's rows and schema, preserving its progress markers and partitioning."""
        self.truncate(name)
        self.widen(name, df.schema.toNullable())
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name, without modifying existing files. Creates the table if missing."""
        if name not in self:
            self.create_empty(name, df.schema)
        table = self._tables[name] = self.table(name)
        stored_fields, incoming_fields = (
            {field.simpleString() for field in side.schema} for side in (table, df)
        )
        if stored_fields != incoming_fields:
            raise ValueError(
                f"{name} and the rows to add differ in {', '.join(sorted(stored_fields ^ incoming_fields))}"
            )
        self._writes.setdefault(name, []).append(
            self._pool.submit(self._write, name, table, df)
        )

    def widen(self, name: str, schema: StructType) -> None:
        """Evolve a table's columns or constraints without rewriting files. New columns read as null in old files."""
        self._tables[name] = self.table(name)._replace(schema=schema)

    def take_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Remove whole partitions from a table and return their rows, so that a subset can be appended again."""
        table = self._finished(name)
        return self._take(name, table.paths, table.paths_of(partitions))

    def take_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Like :meth:`take_partitions`, but for individual files, given as the URLs Spark reports."""
        table = self._finished(name)
        removed_paths = [_to_relative_path(table, file) for file in files]
        affected_folders = {file.rpartition("/")[0] for file in removed_paths} & set(
            table.paths
        )
        expanded_paths = [
            _to_relative_path(table, file)
            for file in self.target.scan(
                table._replace(paths=[*affected_folders])
            ).inputFiles()
        ]
        return self._take(
            name,
            [
                *(path for path in table.paths if path not in affected_folders),
                *expanded_paths,
            ],
            removed_paths,
        )

    def record(self, name: str, **markers: Any) -> None:
        """Set JSON-serializable progress markers on a table. They are published atomically with its rows."""
        table = self.table(name)
        self._tables[name] = table._replace(progress={**table.progress, **markers})

    def abandon(self) -> None:
        """Roll back the changes staged so far. Their files remain as orphans, as they would after a crash."""
        self.outcome()
        self._tables, self._writes = {}, {}

    def read(self, name: str) -> DataFrame:
        """Wait for the table's writes and read it with the staged changes applied."""
        return self.target.scan(self._finished(name))

    def outcome(self) -> dict[str, StoredTable]:
        """Wait for all writes and return the changed tables."""
        return {name: self._finished(name) for name in self._tables}

    def _take(
        self, name: str, paths: Sequence[str], removed_paths: Sequence[str]
    ) -> DataFrame:
        table = self.table(name)
        self._tables[name], self._writes[name] = (
            table._replace(paths=sorted(set(paths) - set(removed_paths))),
            [],
        )
        return self.target.scan(table._replace(paths=removed_paths))

    def _finished(self, name: str) -> StoredTable:
        table = self.table(name)
        added_paths = [
            path for future in self._writes.get(name, []) for path in future.result()
        ]
        return table._replace(paths=[*table.paths, *added_paths])

    def _write(self, name: str, table: StoredTable, df: DataFrame) -> list[str]:
        root = self.target.root
        folder = f"{name}/{uuid4().hex}"
        if table.partition_by:
            df = df.withColumn("part", F.col(table.partition_by))
        if log.isEnabledFor(logging.DEBUG):
            log.debug("plan for %s:", name)
            df.explain()
        df.write.parquet(root.path(folder), partitionBy=table.partition_by and "part")
        log.info("wrote %s", root.path(folder))
        if table.partition_by:
            return [
                f"{folder}/{partition}" for partition in root.names(f"{folder}/*=*")
            ]
        return [folder]


def _to_relative_path(table: StoredTable, file_url: str) -> str:
    """Convert a file URL to ``<table>/<write id>[/<partition>]/<file name>``."""
    return "/".join(unquote(file_url).split("/")[-4 if table.partition_by else -3 :])
