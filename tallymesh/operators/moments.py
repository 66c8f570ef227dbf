"""Exact and approximate second frequency moment (F2), and join size estimation.

F2 is normalised as the sum of squared frequencies divided by the squared item count: 1 if the
stream has a single distinct item, and ``1 / distinct`` if all items are equally frequent. The sum
of squared counters in a sketch row is an unbiased estimate of the numerator. See Alon, Matias and
Szegedy, "The Space Complexity of Approximating the Frequency Moments", 1996.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    median,
    stack,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import normalized_f2, decimal_product
from tallymesh.functions.sketch_hashing import Hashing
from tallymesh.operators.frequencies import item_frequencies
from tallymesh.operators.sketches import CELL_KEYS, CountSketch, count_sketch
from tallymesh.plans.combining import create_single_row, merge_by_key, union_by_name
from tallymesh.plans.scratch import snapshot


def frequency_statistics(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics from exact frequencies.

    Columns: ``*by, total_items, distinct_items, max_freq, sum_squares, f2``.
    """
    total = F.sum("freq")
    sum_squares = F.sum(decimal_product(col("freq"), col("freq")))
    return freqs.groupBy(*by).agg(
        coalesce(total, lit(0)).alias("total_items"),
        count("*").alias("distinct_items"),
        coalesce(F.max("freq"), lit(0)).alias("max_freq"),
        coalesce(sum_squares, lit(0)).alias("sum_squares"),
        normalized_f2(sum_squares, total).alias("f2"),
    )


def exact_f2(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact F2 as ``*by, total_items, sum_squares, f2``.

    ``sum_squares`` is a decimal because it can exceed 64 bits.
    """
    return frequency_statistics(freqs, by).select(
        *by, "total_items", "sum_squares", "f2"
    )


def estimate_sum_squares(sketch: CountSketch) -> DataFrame:
    """Sum the squared counters in each sketch row and return the median across rows.

    Columns: ``*by, total_items, est_sum_squares``.
    """
    counter = col("counter").cast("double")
    row_totals = sketch.cells.groupBy(*sketch.by, "row_id").agg(
        F.sum("hits").alias("items"), F.sum(counter * counter).alias("squares")
    )
    return row_totals.groupBy(*sketch.by).agg(
        coalesce(F.max("items"), lit(0)).alias("total_items"),
        coalesce(median("squares"), lit(0.0)).alias("est_sum_squares"),
    )


def estimate_f2(sketch: CountSketch) -> DataFrame:
    """Estimate F2 from a sketch as ``*by, total_items, f2_estimate``; null for an empty stream."""
    f2 = normalized_f2(col("est_sum_squares"), col("total_items"))
    return estimate_sum_squares(sketch).select(
        *sketch.by, "total_items", f2.alias("f2_estimate")
    )


def running_f2(cells: DataFrame, step_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Estimate F2 from the cumulative sum of ``cells`` at each step.

    Columns: ``*by, <step_col>, total_items, f2_estimate``. Cumulative sketches are never
    materialised. Instead, the changes in each cell's squared counter are summed, so the cost is
    linear in the number of cells regardless of the number of steps. Null steps sort first.
    """

    def running_sum(value_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys, *by).orderBy(step_col)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    delta = col("counter")
    square_delta = decimal_product(
        delta, 2 * running_sum("counter", "bucket", "row_id") - delta
    )
    row_totals = (
        cells.withColumn("growth", square_delta)
        .groupBy(*by, step_col, "row_id")
        .agg(F.sum("growth").alias("squares"), F.sum("hits").alias("items"))
        .withColumns(
            {name: running_sum(name, "row_id") for name in ("squares", "items")}
        )
    )
    total = F.max("items")
    return row_totals.groupBy(*by, step_col).agg(
        total.alias("total_items"),
        normalized_f2(median("squares"), total).alias("f2_estimate"),
    )


def trailing_f2(daily_sketch: CountSketch, day_col: str, days: int) -> DataFrame:
    """Estimate F2 over a sliding window of ``days`` calendar days ending on each sketch's date.

    Columns: ``*keys, window_items, f2_estimate``. ``day_col`` is the date column among the sketch
    keys. Each daily sketch is added to a running sketch on its own date and subtracted when it
    leaves the window, so the cost is independent of the window length.
    """
    require_positive(days=days)
    group_keys = [key for key in daily_sketch.by if key != day_col]
    additions = [col(day_col), col("counter"), col("hits")]
    retractions = [date_add(day_col, days), -col("counter"), -col("hits")]
    deltas = stack(lit(2), *additions, *retractions).alias(day_col, "counter", "hits")
    estimates = running_f2(
        daily_sketch.cells.select(*group_keys, *CELL_KEYS, deltas), day_col, group_keys
    )
    sketched_days = daily_sketch.cells.select(*daily_sketch.by).distinct()
    return estimates.join(
        sketched_days, list(daily_sketch.by), "semi"
    ).withColumnRenamed("total_items", "window_items")


def estimate_join_sizes(sketch: CountSketch) -> DataFrame:
    """Estimate the cardinality of a join on ``item`` for every pair of sketched streams.

    The sketch must have exactly one key, e.g. ``port``. Columns: ``port_a < port_b, items_a,
    items_b, est_join_rows``. The estimate is the median inner product of the counters across
    sketch rows. Sketches are joined by cell, so the cost depends on the number of streams but not
    on their length.
    """
    if len(sketch.by) != 1:
        raise ValueError(f"the sketch must have exactly one key, got {sketch.by}")
    (key,) = sketch.by
    cells = snapshot(sketch.cells).frame
    # A sentinel cell per row holds the item count and lets streams with no common bucket join.
    sentinels = cells.groupBy(key, "row_id").agg(
        lit(-1).alias("bucket"), lit(0).alias("counter"), F.sum("hits").alias("items")
    )
    all_cells = union_by_name(cells, sentinels).select(
        *CELL_KEYS, key, col("counter").cast("double"), "items"
    )
    left, right = (
        all_cells.toDF(*CELL_KEYS, f"{key}_{s}", f"counter_{s}", f"items_{s}")
        for s in "ab"
    )
    pair_keys = [f"{key}_a", f"{key}_b"]
    size_aggs = [F.max(name).alias(name) for name in ("items_a", "items_b")]
    return (
        left.join(right, list(CELL_KEYS))
        .filter(col(pair_keys[0]) < col(pair_keys[1]))
        .groupBy(*pair_keys, "row_id")
        .agg(*size_aggs, F.sum(col("counter_a") * col("counter_b")).alias("product"))
        .groupBy(*pair_keys)
        .agg(*size_aggs, median("product").alias("est_join_rows"))
    )


def key_skew_profile(
    df: DataFrame, columns: Sequence[str], hashing: Hashing
) -> DataFrame:
    """Profile the skew of each integer key column in a single scan.

    Columns: ``column_name, total_items, distinct_items, max_freq, f2, f2_estimate``.
    """
    by = ["column_name"]
    column_names = create_single_row(df.sparkSession).select(
        explode(lit(list(columns))).alias(*by)
    )
    freqs = item_frequencies(df.unpivot([], list(columns), *by, "item"), by)
    exact_stats = frequency_statistics(freqs, by).drop("sum_squares")
    estimates = estimate_f2(count_sketch(freqs, hashing, by, "freq")).drop(
        "total_items"
    )
    count_cols = ["total_items", "distinct_items", "max_freq"]
    return merge_by_key(by, column_names, exact_stats, estimates).fillna(0, count_cols)
