"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallymesh.operators.components import connected_components
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import skew_aware_join

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Ranges are hash-partitioned, so over-split each group by this factor to balance the partitions.
_RANGES_PER_PARTITION = 8

_FRACTION_BITS = 52

# Columns produced by ``document_key``.
DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]

# Columns added by ``tile_for_join``.
TILE_COLUMNS = ["left_tile", "right_tile"]


def document_key() -> dict[str, Column]:
    """Build a composite key that distinguishes texts even when ids are null or duplicated.

    Including the id spreads duplicate texts across partitions.
    """
    doc = coalesce(col("doc_id").cast("long"), lit(0))
    return {"doc": doc, "text_hash": xxhash64(col("doc_id").isNull(), "text")}


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(*columns), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(1 << _FRACTION_BITS)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each job in this context as soon as the job ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def snapshot_with_shuffle_cleanup(df: DataFrame, **stats: Column) -> Snapshot:
    """Materialise ``df`` as a snapshot and delete the shuffle files used to compute it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return snapshot(df, **stats)


def wrap(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unwrap(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap`` and append ``results``, replacing same-named ones."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    inputs = {name: col("row").getField(name) for name in names}
    return wrapped.select(
        *(column.alias(name) for name, column in (inputs | results).items())
    )


def running_totals(
    rows: DataFrame, by: Sequence[str], order_by: str, amount: Column
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows of the same group.

    ``order_by`` must be a 64-bit hash column and the ``by`` columns must be non-null. The leading
    bits of the hash split each group into even ranges. Each range is summed separately and offset
    by the total of the preceding ranges, so no task processes a whole group.
    """
    bits = (Limits.of(rows).partitions * _RANGES_PER_PARTITION).bit_length()
    bucketed = rows.withColumns(
        {"_range": shiftright(order_by, 64 - bits), "_amount": amount}
    )
    keys = [*by, "_range"]

    def sum_preceding(partition_columns: Sequence[str], sort_column: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(sort_column)
        running_sum = F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_sum - col("_amount")

    totals = bucketed.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(*keys, sum_preceding(by, "_range").alias("_shift"))
    prefix_sum = col("_shift") + sum_preceding(keys, order_by)
    return bucketed.join(offsets, keys).select(
        *rows.columns, prefix_sum.alias("before")
    )


def tile_for_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides so each pair of rows matching ``on`` shares exactly one tile.

    Tiles are identified by ``TILE_COLUMNS`` and hold about ``tile_rows`` rows per side, regardless
    of key skew. Rows whose join key is missing from the other side are dropped.
    """
    sides = {"left": left, "right": right}
    left_counts, right_counts = (
        rows.groupBy(*on).agg(ceil(count("*") / tile_rows).alias(f"{side}_tiles"))
        for side, rows in sides.items()
    )
    tile_counts = snapshot_with_shuffle_cleanup(
        left_counts.join(right_counts, list(on))
    )

    def replicate(side: str, other: str) -> DataFrame:
        columns = sides[side].columns
        salt = pmod(xxhash64(*columns), f"{side}_tiles")
        other_salts = explode(sequence(lit(0), col(f"{other}_tiles") - 1))
        salted = skew_aware_join(sides[side], tile_counts, list(on)).withColumn(
            f"{side}_tile", salt
        )
        replicated = salted.withColumn(f"{other}_tile", other_salts).select(
            *columns, *TILE_COLUMNS
        )
        # Re-alias the columns to avoid ambiguous references between the two sides.
        return replicated.toDF(*replicated.columns)

    return replicate("left", "right"), replicate("right", "left")


def with_components(nodes: Sized, edges: DataFrame) -> Sized:
    """Add ``component_id`` to rows ``node, first_id``, given the edges ``a, b`` between nodes.

    It is the smallest ``first_id`` in the node's connected component, including the node itself.
    """
    components = connected_components(edges)
    linked = snapshot(
        skew_aware_join(nodes.frame.select("node", "first_id"), components, ["node"])
    )
    min_ids = linked.frame.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = skew_aware_join(linked.frame, Sized(min_ids, linked.rows), ["component"])
    labelled = nodes.frame.join(labels.select("node", "component_id"), "node", "left")
    component_id = coalesce("component_id", "first_id")
    return Sized(labelled.withColumn("component_id", component_id), nodes.rows)
