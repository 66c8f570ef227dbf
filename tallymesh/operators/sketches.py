"""DataFrame-backed Count Sketch: construction, merging and point queries.

Every occurrence of an item adds its sign to its bucket in each of ``depth`` rows. Cells are
aggregated map-side, so shuffle volume is bounded by the sketch size and hot items add no extra
cost. See Charikar, Chen and Farach-Colton, "Finding Frequent Items in Data Streams", 2002.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from tallymesh.arguments import require_integer, require_range
from tallymesh.functions.arithmetic import (
    integer_median,
    integer_median_agg,
    long_array,
    integer_divide,
)
from tallymesh.functions.sketch_hashing import ColumnSizedHashing, Hashing
from tallymesh.operators.frequencies import filter_valid_items
from tallymesh.plans.combining import union_by_name
from tallymesh.plans.scratch import snapshot
from tallymesh.plans.skew import HotKeys

CELL_KEYS = ("row_id", "bucket")

# Point queries use one broadcast join per sketch row; above this depth the plan gets too large.
_MAX_JOINED_ROWS = 16


@dataclass(frozen=True)
class CountSketch:
    """One Count Sketch per ``by`` key, all using the same hash functions.

    ``cells`` has the columns ``*by, row_id, bucket, counter, hits`` and omits cells with no updates.
    ``hits`` is the unsigned occurrence count, so it sums to the item total in each sketch row.
    """

    cells: DataFrame
    hashing: Hashing | ColumnSizedHashing
    by: tuple[str, ...] = ()

    def counters(self) -> DataFrame:
        """Return the non-zero cells as ``*by, row_id, bucket, counter``."""
        return self.cells.filter(col("counter") != 0).select(
            *self.by, *CELL_KEYS, "counter"
        )

    def item_counts(self) -> DataFrame:
        """Return the exact number of occurrences in each sketch as ``*by, total_items``."""
        total = integer_divide(coalesce(F.sum("hits"), lit(0)), self.hashing.depth)
        return self.cells.groupBy(*self.by).agg(total.alias("total_items"))

    def rollup(self, *by: str) -> "CountSketch":
        """Merge sketches grouped on ``by``, a subset of the current keys."""
        return CountSketch(merge_cells(self.cells, by), self.hashing, by)


def merge_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``counter`` and ``hits`` for each cell of each sketch."""
    return cells.groupBy(*by, *CELL_KEYS).agg(
        F.sum("counter").alias("counter"), F.sum("hits").alias("hits")
    )


def sketch_updates(
    items: DataFrame, hashing: Hashing | ColumnSizedHashing
) -> DataFrame:
    """Replicate each valid item once per sketch row, adding ``row_id, bucket, sign``."""
    cell = hashing.cell(col("item"), col("_row"))
    row_index = explode(sequence(lit(0), lit(hashing.depth) - 1))
    return (
        filter_valid_items(items)
        .withColumn("_row", row_index)
        .withColumns(cell._asdict())
        .drop("_row")
    )


def cell_increments(
    items: DataFrame,
    hashing: Hashing | ColumnSizedHashing,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each row's cell increments, for ``merge_cells`` to sum alone or with stored cells."""
    occurrences = col(weight) if weight else lit(1)
    return sketch_updates(filter_valid_items(items, by), hashing).select(
        *by,
        *CELL_KEYS,
        (col("sign") * occurrences).alias("counter"),
        occurrences.alias("hits"),
    )


def count_sketch(
    items: DataFrame,
    hashing: Hashing | ColumnSizedHashing,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> CountSketch:
    """Build a Count Sketch from a batch or streaming DataFrame.

    ``weight`` names an optional column of occurrence counts, such as ``freq``.
    """
    cells = merge_cells(cell_increments(items, hashing, by, weight), by)
    return CountSketch(cells, hashing, tuple(by))


def merge_sketches(first: CountSketch, *others: CountSketch) -> CountSketch:
    """Merge several sketches into one. They must use the same hashing and grouping keys."""
    for other in others:
        if other.hashing != first.hashing:
            raise ValueError(
                f"cannot merge sketches under {first.hashing} and {other.hashing}"
            )
        if other.by != first.by:
            raise ValueError(
                f"cannot merge sketches keyed by {first.by} and {other.by}"
            )
    cells = union_by_name(first.cells, *(other.cells for other in others))
    return replace(first, cells=merge_cells(cells, first.by))


def estimate_key_frequencies(sketch: CountSketch, queries: DataFrame) -> DataFrame:
    """Add ``est_freq`` to queries that are unique on ``*by, item``, for a sketch of any size."""
    join_keys = [*sketch.by, *CELL_KEYS]
    row_estimate = col("sign") * coalesce("counter", lit(0))
    return (
        sketch_updates(queries, sketch.hashing)
        .join(sketch.cells.select(*join_keys, "counter"), join_keys, "left")
        .groupBy(*queries.columns)
        .agg(integer_median_agg(row_estimate).alias("est_freq"))
    )


def _estimate_by_broadcast(sketch: CountSketch, queries: DataFrame) -> DataFrame:
    """Estimate frequencies from a single broadcast of the sketch, without shuffling the queries.

    Cells are joined on a flat index across all sketch rows. A join on ``row_id`` itself would be
    pushed down as a filter, resulting in a separate broadcast for each row.
    """
    hashing = sketch.hashing
    row_index = array_position(long_array(hashing.row_ids), col("row_id")) - 1
    cell_index = (row_index * hashing.width + col("bucket")).alias("_slot")
    counters = broadcast(
        sketch.cells.select(*sketch.by, cell_index, col("counter").alias("_value"))
    )

    cell = hashing.cell(col("item"), col("_row"))
    lookup_cols = {
        "_slot": col("_row").cast("long") * hashing.width + cell.bucket,
        "_sign": cell.sign,
    }
    estimate_cols = [f"_reading_{row_index}" for row_index in range(hashing.depth)]
    with_estimates = queries
    for row_index, estimate_col in enumerate(estimate_cols):
        with_estimates = (
            with_estimates.withColumn("_row", lit(row_index))
            .withColumns(lookup_cols)
            .join(counters, [*sketch.by, "_slot"], "left")
            .selectExpr(
                "* EXCEPT (_value)", f"_sign * coalesce(_value, 0) AS {estimate_col}"
            )
        )
    median = integer_median(array(*estimate_cols), lit(hashing.depth))
    estimate = when(col("item").isNotNull(), median)
    return with_estimates.select(*queries.columns, estimate.alias("est_freq"))


def estimate_frequencies(sketch: CountSketch, queries: DataFrame) -> DataFrame:
    """Add ``est_freq`` to any DataFrame with ``*by, item``; null items get a null estimate.

    The estimate is the median of ``sign * counter`` across sketch rows, truncated toward zero. It
    can be negative, and may be non-zero for an item that never occurred. The queries are not
    shuffled unless the sketch's cell count shows that it is too large to broadcast.
    """
    cells = snapshot(sketch.cells)
    sketch = replace(sketch, cells=cells.frame)
    if cells.is_small and sketch.hashing.depth <= _MAX_JOINED_ROWS:
        return _estimate_by_broadcast(sketch, queries)
    # Exclude null items from the join, since they would all be shuffled to one partition.
    join_keys = ["item", *sketch.by]
    valid_queries = filter_valid_items(queries)
    estimates = estimate_key_frequencies(
        sketch, valid_queries.select(*join_keys).distinct()
    )
    with_estimates = (
        HotKeys.of(valid_queries, join_keys)
        .join(valid_queries, estimates, join_keys, "left")
        .fillna(0, ["est_freq"])
    )
    return union_by_name(queries.filter("item IS NULL"), with_estimates)


def estimate_range(sketch: CountSketch, left: int, right: int) -> DataFrame:
    """Return ``item, est_freq`` for every integer in ``[left, right]`` from an ungrouped sketch."""
    require_range(left, right)
    require_integer(range_size=right - left + 1)
    offsets = sketch.cells.sparkSession.range(right - left + 1)
    return estimate_frequencies(
        sketch, offsets.select((col("id") + left).alias("item"))
    )
