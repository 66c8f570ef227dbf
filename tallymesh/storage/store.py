"""A directory of Parquet tables with atomic multi-table commits.

Data is always written to new directories. It becomes visible when a versioned JSON manifest listing
those directories is published, so a job that fails mid-write leaves the tables unchanged.
"""

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymesh.plans.combining import union_by_name
from tallymesh.storage import files

# Older versions remain readable for this many subsequent commits.
RETAINED_VERSIONS = 20


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Attributes:
        merge: Combines rows with the same key. Must not depend on row order.
        folders_by: Column to partition by on disk, which enables partition pruning.
        compacts: Whether to compact parts; not worthwhile if they are large and disjoint.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    folders_by: str | None = None
    compacts: bool = True

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` and cast them to their declared types."""
        schema = StructType.fromDDL(self.schema)
        return rows.select(*schema.names).to(schema)


@dataclass(frozen=True)
class ChangeSet:
    """The contents of one commit: rows to merge, tables to overwrite and JSON metadata to record."""

    add: Mapping[Table, DataFrame] = field(default_factory=dict)
    replace: Mapping[Table, DataFrame] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)


class _Part(NamedTuple):
    folder: str
    loads: int


def keyed_schema(by: Mapping[str, str], columns_ddl: str) -> str:
    """Build a DDL schema from the ``by`` columns (name to type) followed by ``columns_ddl``."""
    return ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in by.items()), columns_ddl]
    )


class Store:
    """A single-writer store for the tables under ``path``.

    A concurrent writer fails to commit. For simultaneous commits, this is guaranteed only where
    rename never overwrites a file, as on HDFS, and not on local disks or object stores.

    ``settings`` are the parameters needed to interpret the stored data. They are saved with the
    first commit, and opening the store with different settings fails. ``None`` skips this check.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Mapping[str, Any] | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        expected_settings = json.loads(json.dumps(settings))
        self._manifest = {
            "version": 0,
            "settings": expected_settings,
            "facts": {},
            "tables": {},
        }
        if manifest_path := files.last_glob_match(
            spark, f"{self.path}/manifests/*.json"
        ):
            self._manifest = json.loads(files.read_text(spark, manifest_path))
        if expected_settings not in (None, self.settings):
            raise ValueError(
                f"{path} was made with the settings {self.settings}, not {expected_settings}"
            )
        self._written: dict[str, files.ManagedPath] = {}
        self._expiring: deque[list[files.ManagedPath]] = deque()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def settings(self) -> Mapping[str, Any]:
        """The settings the store was created with."""
        return self._manifest["settings"]

    @property
    def facts(self) -> Mapping[str, Any]:
        """Commit metadata, with the latest recorded value for each key."""
        return self._manifest["facts"]

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of a table; empty if it has never been written."""
        df = self.read_unmerged(table)
        return table.merge(df) if len(self._parts(table)) > 1 else df

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read the rows as stored, for callers that filter before merging."""
        return self._scan(table, self._parts(table))

    def commit(self, change_set: ChangeSet) -> None:
        """Write the changed tables in parallel, then publish them atomically."""
        with ThreadPoolExecutor() as pool:
            futures = {
                table.name: pool.submit(
                    inheritable_thread_target(self.spark)(write_fn), table, df
                )
                for write_fn, updates in (
                    (self._add, change_set.add),
                    (self._replace, change_set.replace),
                )
                for table, df in updates.items()
            }
        tables = self._manifest["tables"] | {
            name: future.result() for name, future in futures.items()
        }
        metadata = {**self.facts, **change_set.facts}
        manifest = self._manifest | {
            "version": self.version + 1,
            "tables": tables,
            "facts": metadata,
        }

        if self.version and not files.exists(
            self.spark, self._manifest_path(self.version)
        ):
            raise FileExistsError(f"{self.path} was changed by another job")
        manifest_path = self._manifest_path(manifest["version"])
        manifest_file = files.write_text_atomically(
            self.spark, manifest_path, json.dumps(manifest)
        )
        self._manifest = manifest
        self._expire(manifest_file)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}.json"

    def _parts(self, table: Table) -> list[_Part]:
        return [_Part(*part) for part in self._manifest["tables"].get(table.name, [])]

    def _scan(self, table: Table, parts: Sequence[_Part]) -> DataFrame:
        paths = [f"{self.path}/tables/{part.folder}" for part in parts]
        read_parquet = self.spark.read.schema(table.schema).parquet
        # Spark's partition discovery supports only one root directory per read.
        return (
            union_by_name(*map(read_parquet, paths))
            if table.folders_by and paths
            else read_parquet(*paths)
        )

    def _write(self, table: Table, rows: DataFrame) -> str:
        part_dir = files.allocate_folder(self.spark, f"{self.path}/tables", table.name)
        self._written[part_dir.name] = part_dir
        if table.folders_by:
            rows = rows.hint("rebalance", table.folders_by)
        rows.write.parquet(part_dir.path, partitionBy=table.folders_by)
        return part_dir.name

    def _replace(self, table: Table, rows: DataFrame) -> list[_Part]:
        return [_Part(self._write(table, table.conform(rows)), 1)]

    def _add(self, table: Table, rows: DataFrame) -> list[_Part]:
        """Write ``rows`` as a new part, compacting in earlier parts of equal or lower load count.

        As in a binary counter, ``n`` loads leave at most ``log2(n) + 1`` parts and rewrite each
        row at most that many times, so a small load rarely rewrites a large table.
        """
        parts = self._parts(table)
        load_count = 1
        rows = table.conform(rows)
        while table.compacts and parts and parts[-1].loads <= load_count:
            load_count += parts[-1].loads
            rows = rows.unionByName(self._scan(table, [parts.pop()]))
        return [*parts, _Part(self._write(table, table.merge(rows)), load_count)]

    def _expire(self, manifest_file: files.ManagedPath) -> None:
        """Delete paths written by this instance that no retained version references."""
        active_dirs = {
            part_dir
            for parts in self._manifest["tables"].values()
            for part_dir, _ in parts
        }
        self._expiring.append(
            [self._written.pop(name) for name in self._written.keys() - active_dirs]
        )
        self._written[manifest_file.name] = manifest_file
        if len(self._expiring) > RETAINED_VERSIONS:
            for path in self._expiring.popleft():
                path.remove()


class IncrementalStore(Store):
    """A store with idempotent loads: each load ID is applied only once."""

    @property
    def loads(self) -> list[str]:
        """The IDs of the applied loads, in commit order."""
        return list(self.facts.get("loads", []))

    def apply(self, load_id: str, rows: Mapping[Table, DataFrame]) -> bool:
        """Merge a load's rows. Return ``False`` without reading them if it was already applied."""
        if load_id in self.loads:
            return False
        self.commit(ChangeSet(add=rows, facts={"loads": [*self.loads, load_id]}))
        return True
