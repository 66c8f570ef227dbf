"""Count Sketch persistence. Cells are stored with the hash parameters needed to interpret them."""

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallymesh.functions.sketch_hashing import describe_hashing, restore_hashing
from tallymesh.operators.sketches import CountSketch
from tallymesh.plans.scratch import snapshot
from tallymesh.storage.store import ChangeSet, Store, Table, keyed_schema

SKETCH_SCHEMA = "row_id long, bucket int, counter long, hits long"


def _sketch_metadata(sketch: CountSketch) -> dict[str, Any]:
    dtypes = dict(sketch.cells.dtypes)
    key_types = {key: dtypes[key] for key in sketch.by}
    return {
        "content": "sketches",
        "hashing": describe_hashing(sketch.hashing),
        "by": key_types,
    }


def _table(store: Store) -> Table:
    key_cols = store.settings["by"]

    def keep_latest_version(cells_df: DataFrame) -> DataFrame:
        # Window partitions stay small: each holds a few versions of one fixed-size sketch.
        latest_version = F.max("version").over(Window.partitionBy(*key_cols))
        return (
            cells_df.withColumn("latest", latest_version)
            .filter("version = latest")
            .drop("latest")
        )

    return Table(
        "cells",
        keyed_schema(key_cols, f"{SKETCH_SCHEMA}, version long"),
        keep_latest_version,
    )


def save_sketches(sketch: CountSketch, path: str) -> None:
    """Upsert one sketch per key, leaving other stored keys unchanged.

    The manifest records the width and hash coefficients, and writes with different hash parameters
    are rejected. It also records the item count of an unkeyed sketch; for keyed sketches, use
    ``CountSketch.item_counts``.
    """
    store = Store(sketch.cells.sparkSession, path, _sketch_metadata(sketch))
    table = _table(store)
    cells_df = sketch.cells.withColumn("version", lit(store.version + 1))
    if not sketch.by:
        cells_snapshot = snapshot(cells_df, hits=expr("coalesce(sum(hits), 0)"))
        metadata = {"total_items": cells_snapshot.stats["hits"] // sketch.hashing.depth}
        store.commit(ChangeSet(replace={table: cells_snapshot.frame}, facts=metadata))
    elif store.version:
        store.commit(ChangeSet(add={table: cells_df}))
    else:
        store.commit(ChangeSet(replace={table: cells_df}))


def load_sketches(
    spark: SparkSession, path: str, where: Column | None = None
) -> CountSketch:
    """Load the sketches stored under ``path``, optionally filtering their keys with ``where``."""
    store = Store(spark, path)
    if not store.version or store.settings.get("content") != "sketches":
        raise FileNotFoundError(f"no sketch is stored under {path}")
    hashing = restore_hashing(store.settings["hashing"])
    cells_df = store.read(_table(store)).drop("version")
    sketch = CountSketch(cells_df, hashing, tuple(store.settings["by"]))
    return sketch if where is None else replace(sketch, cells=cells_df.filter(where))
