"""Parquet result tables with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned manifest lists the folders that make up
each table and is renamed into place last. A job that fails mid-commit therefore leaves the previous
snapshot intact, and its uncommitted files are never read.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickerlex.runtime.filesystem import StoragePath, OwnedFolder
from tickerlex.runtime.scratch import COMPRESSION, materialize, new_scratch_path

Transform = Callable[[DataFrame], DataFrame]

# Parts up to this size are always compacted with incoming rows.
SMALL_PART_BYTES = 256 * 2**10
# Number of versions retained. A reader on an older snapshot may find its files deleted.
READABLE_VERSIONS = 10


@dataclass(frozen=True)
class Table:
    """Schema, merge behavior and file layout of a stored table.

    `merge` reduces rows with the same key to at most one row, and must give the same result however
    the rows are batched. Without it, the table is append-only. `partition_by` is a low-cardinality
    SQL expression with path-safe values, such as a month. Each file is sorted by `sort_by` so that
    range filters on that column can skip most Parquet pages.
    """

    name: str
    schema: str
    merge: Transform | None = None
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partitions_of(self, df: DataFrame) -> set[str]:
        values = df.selectExpr(f"string({self.partition_by})").distinct()
        return {row[0] for row in values.collect()}


class Part(NamedTuple):
    """The data files written by one commit for a table or one of its partitions."""

    folder: str
    partition: str | None
    size: int


class Store:
    """The tables under one path, as of the latest commit. Supports a single writer at a time.

    `notes` holds lightweight metadata committed with the tables, such as the batches they include.
    """

    def __init__(
        self, spark: SparkSession, path: str, small_part_bytes: int = SMALL_PART_BYTES
    ):
        self.spark = spark
        self.path = path
        self.notes: dict[str, Any] = {}
        self._small_part_bytes = small_part_bytes
        self._manifests = StoragePath(spark, f"{path}/manifests")
        self._version = 0
        self._parts: dict[str, list[Part]] = {}
        self._own_folders: list[OwnedFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=READABLE_VERSIONS)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, including commits made by other writers."""
        if names := self._manifests.names():
            manifest = json.loads((self._manifests / names[-1]).read_text())
            self._version, self.notes = manifest["version"], manifest["notes"]
            self._parts = {
                name: [Part(*part) for part in parts]
                for name, parts in manifest["parts"].items()
            }

    def folders(self, table: Table) -> list[str]:
        """Return the folders containing the table's current data files, oldest first."""
        return [self._folder(part) for part in self._parts.get(table.name, [])]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. The store's owner is responsible for cleanup."""
        names = StoragePath(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in names
            if name not in self._used_names()
        ]

    def read(
        self,
        table: Table,
        key_filter: Transform | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        `key_filter` filters rows by key and `partitions` prunes partitions, both before merging.
        """
        parts = [
            part
            for part in self._parts.get(table.name, [])
            if partitions is None or part.partition in partitions
        ]
        df = self._scan(table, parts)
        if key_filter:
            df = key_filter(df)
        may_have_duplicate_keys = len({part.partition for part in parts}) < len(parts)
        if table.merge and may_have_duplicate_keys:
            df = table.merge(df)
        return df.select(*table.columns)

    def commit(
        self,
        *,
        replace: Mapping[Table, DataFrame] | None = None,
        add: Mapping[Table, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically overwrite the `replace` tables, merge into the `add` tables and save `notes`."""
        parts = dict(self._parts)
        for table, df in (replace or {}).items():
            parts[table.name] = self._write(table, df)
        for table, df in (add or {}).items():
            parts[table.name] = self._add(table, df)
        version = self._version + 1
        all_notes = {**self.notes, **(notes or {})}
        self._write_manifest({"version": version, "parts": parts, "notes": all_notes})
        self._version, self._parts, self.notes = version, parts, all_notes
        self._remove_superseded()

    def _write_manifest(self, manifest: dict) -> None:
        """Publish the manifest via a rename, which fails if another writer committed this version."""
        temp_path = self._manifests / f"_{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(manifest))
        temp_path.move_to(self._manifests / f"{manifest['version']:012d}.json")

    def _add(self, table: Table, df: DataFrame) -> list[Part]:
        """Write `df`, compacting it with small, recent parts in the affected partitions."""
        df = df.select(*table.columns)
        affected_partitions = [None]
        parts = self._parts.get(table.name, [])
        if table.partition_by and parts:
            df = materialize(df)
            affected_partitions = table.partitions_of(df)
        parts_to_compact = []
        for partition in affected_partitions:
            parts_to_compact += self._worth_rewriting(
                [p for p in parts if p.partition == partition]
            )
        if parts_to_compact:
            df = df.unionByName(self._scan(table, parts_to_compact))
        new_parts = self._write(table, table.merge(df) if table.merge else df)
        return [part for part in parts if part not in parts_to_compact] + new_parts

    def _worth_rewriting(self, parts: list[Part]) -> list[Part]:
        """Select parts to compact, skipping a large part until newer parts add up to its size.

        Write cost then scales with the change rather than the table, and reads merge few parts.
        """
        for index, part in enumerate(parts):
            if part.size <= self._small_part_bytes + sum(
                p.size for p in parts[index + 1 :]
            ):
                return parts[index:]
        return []

    def _write(self, table: Table, df: DataFrame) -> list[Part]:
        folder = StoragePath(self.spark, f"{self.path}/data").new_folder(table.name)
        self._own_folders.append(folder)
        df = df.to(StructType.fromDDL(table.schema))
        sort_cols = [table.sort_by] if table.sort_by else []
        if not table.partition_by:
            df = df.sortWithinPartitions(sort_cols) if sort_cols else df
            df.write.parquet(str(folder), "append", compression=COMPRESSION)
            return [Part(folder.name, None, folder.size())]
        df = df.withColumn("partition", expr(table.partition_by))
        df = df.hint("rebalance", "partition").sortWithinPartitions(
            "partition", *sort_cols
        )
        df.write.parquet(
            str(folder), "append", partitionBy="partition", compression=COMPRESSION
        )
        return [
            Part(folder.name, name.removeprefix("partition="), (folder / name).size())
            for name in folder.names()
        ]

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*map(self._folder, parts))

    def _folder(self, part: Part) -> str:
        folder = f"{self.path}/data/{part.folder}"
        return (
            folder if part.partition is None else f"{folder}/partition={part.partition}"
        )

    def _used_names(self) -> set[str]:
        return {part.folder for parts in self._parts.values() for part in parts}

    def _remove_superseded(self) -> None:
        """Delete folders written by this instance that no retained version references."""
        self._recently_used.append(self._used_names())
        in_use = set().union(*self._recently_used)
        for folder in self._own_folders:
            if folder.name not in in_use:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in in_use
        ]


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts until the application exits."""
    return Store(spark, new_scratch_path(spark, "store"))
