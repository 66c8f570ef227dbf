"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, can be reused by several plans and survives executor
loss. It also provides an exact row count, which determines whether it can be broadcast.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tallymesh.plans.limits import Limits
from tallymesh.storage.files import ManagedPath, allocate_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
OUTPUT_DIR = "spark.tallymesh.outputDir"

# Snapshots hold mostly distinct values and are read only after the write completes, so they need
# no dictionary encoding or _SUCCESS marker. Small row groups, with size checks starting at the
# first row, bound memory use even for very wide rows.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_log = logging.getLogger(__name__)
_scratch_folders: dict[str, ManagedPath] = {}
_current_scope: ContextVar["Scope | None"] = ContextVar("snapshot scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> ManagedPath:
    """Allocate a temporary folder that all executors can access, deleted on application exit."""
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _scratch_folders:
        scratch_root = allocate_folder(spark, shared_dir, "tallymesh-scratch")
        scratch_root.remove_at_exit()
        _scratch_folders.setdefault(shared_dir, scratch_root)
    return allocate_folder(spark, _scratch_folders[shared_dir].path, label)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Allocate and log a unique, persistent path for a job's output.

    The path is under ``spark.tallymesh.outputDir`` if set, otherwise the checkpoint directory.
    """
    path = allocate_folder(
        spark, spark.conf.get(OUTPUT_DIR, None) or _get_shared_dir(spark), label
    ).path
    _log.info("Writing %s to %s", label, path)
    return path


class Sized:
    """A DataFrame with a known upper bound, ``rows``, on its row count."""

    def __init__(self, df: DataFrame, rows: int) -> None:
        self.frame = df
        self.rows = rows

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.rows <= Limits.of(self.frame).broadcast_rows

    def select(self, *expressions: str) -> "Sized":
        """Select SQL expressions, preserving the row count bound."""
        return Sized(self.frame.selectExpr(*expressions), self.rows)

    def renamed(self, **new_names: str) -> "Sized":
        """Rename columns given as ``old="new"``, preserving the row count bound."""
        return Sized(self.frame.withColumnsRenamed(new_names), self.rows)


class Snapshot(Sized):
    """A materialized intermediate table whose statistics are computed lazily from its files."""

    def __init__(
        self, df: DataFrame, folder: ManagedPath, aggregates: Mapping[str, Column]
    ) -> None:
        self.frame = df
        self.folder = folder
        self._measures = aggregates

    @cached_property
    def stats(self) -> Mapping[str, Any]:
        """The row count (``rows``) and the values of the aggregates passed to ``snapshot``."""
        agg_exprs = (expr.alias(name) for name, expr in self._measures.items())
        (stats_row,) = self.frame.agg(count("*").alias("rows"), *agg_exprs).collect()
        return stats_row.asDict()

    @property
    def rows(self) -> int:
        """The exact number of rows."""
        return self.stats["rows"]

    def release(self) -> None:
        """Delete the files. Afterwards, no plan can read them and ``stats`` works only if cached."""
        self.folder.remove()


def snapshot(df: DataFrame, **stats: Column) -> Snapshot:
    """Eagerly write ``df`` to scratch. ``stats`` are aggregates to compute with the row count."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "snapshot")
    if scope := _current_scope.get():
        scope.folders.append(folder)
    df.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return Snapshot(spark.read.schema(df.schema).parquet(folder.path), folder, stats)


@dataclass(frozen=True)
class Scope:
    """Tracks the snapshots to delete when a ``temporary_snapshots`` block exits."""

    outer: "Scope | None"
    folders: list[ManagedPath] = field(default_factory=list)

    def keep(self, result: Snapshot) -> Snapshot:
        """Exclude a snapshot from this scope's cleanup and move it to the outer scope, if any."""
        self.folders.remove(result.folder)
        if self.outer:
            self.outer.folders.append(result.folder)
        return result


@contextmanager
def temporary_snapshots() -> Iterator[Scope]:
    """On exit, delete every snapshot that the current thread created inside the block.

    Long-running applications should wrap each unit of work in this context manager and write or
    collect their results before it exits.
    """
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()
