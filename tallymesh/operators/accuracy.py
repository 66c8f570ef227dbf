"""Evaluate sketch accuracy against exact frequencies.

Functions that take ``freqs`` read it more than once, so pass a stored table or a snapshot.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import integer_median_agg, relative_error
from tallymesh.functions.hashing import DEFAULT_SEED
from tallymesh.functions.sketch_hashing import ColumnSizedHashing, Hashing
from tallymesh.operators.frequencies import domain_size, in_range, top_k
from tallymesh.operators.moments import estimate_f2, frequency_statistics
from tallymesh.operators.sketches import (
    CountSketch,
    count_sketch,
    estimate_key_frequencies,
    sketch_updates,
)
from tallymesh.plans.combining import merge_by_key, sum_by_key
from tallymesh.plans.scratch import Sized, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

SETTING_FIELDS = ("sketch_depth", "sketch_width", "range_left", "range_right", "top_k")


def _frequency_error() -> Column:
    return relative_error(col("est_freq"), col("freq"))


def top_k_estimates(freqs: DataFrame, sketch: CountSketch, k: int) -> DataFrame:
    """Return ``*by, item, item_rank, freq, est_freq`` for the exact top ``k`` items."""
    top_items = top_k(freqs, k, sketch.by).select(
        *sketch.by, "item", "item_rank", "freq"
    )
    return estimate_key_frequencies(sketch, top_items)


def top_k_error(freqs: DataFrame, sketch: CountSketch, ks: Sequence[int]) -> DataFrame:
    """Compute the mean relative error over the exact top ``k`` items for each ``k`` in ``ks``.

    Returns ``*by, k, top_items, avg_rel_error``. The mean covers ``top_items`` items, which may be
    fewer than ``k``, and is null if there are none.
    """
    require_positive(k=min(ks, default=0))

    def summarize_errors(k: int) -> Column:
        error = when(col("item_rank") <= k, _frequency_error())
        metrics = [count(error).alias("top_items"), avg(error).alias("avg_rel_error")]
        return struct(lit(k).alias("k"), *metrics)

    return (
        top_k_estimates(freqs, sketch, max(ks))
        .groupBy(*sketch.by)
        .agg(array(*map(summarize_errors, ks)).alias("per_k"))
        .select(*sketch.by, inline("per_k"))
    )


def sketch_accuracy(
    freqs: DataFrame,
    sketch: CountSketch,
    top_estimates: DataFrame,
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Compute sketch accuracy metrics and merge them with ``extra_dfs`` by grouping key.

    Returns ``*by, range_items, distinct_items, f2, f2_estimate, avg_rel_error`` plus the columns
    of ``extra_dfs``. ``freqs`` holds the frequencies the sketch was built from, and
    ``top_estimates`` holds the most frequent items with their ``est_freq``.
    """
    by = sketch.by
    exact_stats = frequency_statistics(freqs, by).withColumnRenamed(
        "total_items", "range_items"
    )
    return merge_by_key(
        by,
        exact_stats.select(*by, "range_items", "distinct_items", "f2"),
        estimate_f2(sketch).drop("total_items"),
        top_estimates.groupBy(*by).agg(avg(_frequency_error()).alias("avg_rel_error")),
        *extra_dfs,
    )


def report_columns(left: int, right: int) -> list[Column | str]:
    """Return the sketch report columns for the range ``[left, right]``, in standard order."""
    count_cols = [
        "total_items",
        "range_items",
        "distinct_items",
        domain_size(left, right),
    ]
    return [*count_cols, "f2", "f2_estimate", "avg_rel_error"]


def sketch_report(
    freqs: DataFrame, hashing: Hashing, left: int, right: int, k: int
) -> DataFrame:
    """Sketch the items in a closed range and report counts, F2 and top-``k`` error in one row."""
    range_freqs = freqs.filter(in_range(left, right))
    sketch = count_sketch(range_freqs, hashing, weight="freq")
    total = sum_by_key((), freqs.select(col("freq").alias("total_items")))
    report = sketch_accuracy(
        range_freqs, sketch, top_k_estimates(range_freqs, sketch, k), total
    )
    return report.select(*report_columns(left, right))


def sketch_settings_report(
    freqs: DataFrame, settings: DataFrame, stream: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a sketch report for every row of ``settings`` in a single query plan.

    ``freqs`` is keyed by the column named by ``stream``. ``settings`` has a unique ``setting_id``,
    the stream column and the ``SETTING_FIELDS``. A setting with a null field, a size below 1 or
    reversed bounds gets ``is_valid`` false and null metrics.
    """
    is_valid = col(stream).isNotNull() & (col("range_left") <= col("range_right"))
    for size_col in ("sketch_depth", "sketch_width", "top_k"):
        is_valid &= col(size_col) > 0
    settings = settings.withColumn("is_valid", coalesce(is_valid, lit(False)))
    valid_settings = snapshot(
        settings.filter("is_valid").select("setting_id", stream, *SETTING_FIELDS)
    )

    by = ["setting_id", "sketch_depth", "sketch_width"]
    setting_freqs = skew_aware_join(freqs, valid_settings, [stream])
    range_freqs = snapshot(
        setting_freqs.filter("item BETWEEN range_left AND range_right")
    ).frame
    hashing = ColumnSizedHashing(col("sketch_depth"), col("sketch_width"), seed)
    sketch = count_sketch(range_freqs, hashing, by, "freq")
    sketch = replace(sketch, cells=snapshot(sketch.cells).frame)
    top_items = top_k(range_freqs, col("top_k"), by)
    stream_sizes = freqs.groupBy(stream).agg(F.sum("freq").alias("total_items"))
    report = sketch_accuracy(
        range_freqs,
        sketch,
        estimate_key_frequencies(sketch, top_items.select(*by, "item", "freq")),
        skew_aware_join(stream_sizes, valid_settings, [stream], hot=HotKeys()).select(
            *by, "total_items"
        ),
        settings.select(*by, "is_valid"),
    )
    count_cols = [
        when(col("is_valid"), coalesce(name, lit(0))).alias(name)
        for name in ("total_items", "range_items", "distinct_items")
    ]
    return report.select(
        "setting_id", "is_valid", *count_cols, "f2", "f2_estimate", "avg_rel_error"
    )


def sketch_width_search(
    freqs: DataFrame, hashing: Hashing, k: int, target: float, max_width: int
) -> DataFrame:
    """Double the width, starting at ``hashing.width``, until top-``k`` error is at most ``target``.

    Returns ``sketch_width, avg_rel_error, target_met`` for each width tried, up to ``max_width``.
    Only the widest sketch is built. Each smaller width divides its width, so a narrow bucket is
    the sum of the wide buckets congruent to it modulo the smaller width.
    """
    require_positive(k=k, max_width=max_width)
    min_width = hashing.width
    if max_width < min_width:
        raise ValueError(
            f"max_width {max_width} is below the starting width {min_width}"
        )
    widths = [
        min_width << step for step in range((max_width // min_width).bit_length())
    ]
    widest_hashing = replace(hashing, width=widths[-1])

    residue = (col("bucket") % min_width).alias("residue")
    cells = count_sketch(freqs, widest_hashing, weight="freq").cells.select(
        "*", residue
    )
    top_buckets = sketch_updates(top_k(freqs, k), widest_hashing).select(
        "item", "freq", "row_id", "sign", residue, col("bucket").alias("own_bucket")
    )
    errors = (
        skew_aware_join(
            cells,
            Sized(top_buckets, k * widest_hashing.depth),
            ["row_id", "residue"],
            hot=HotKeys(),
        )
        .withColumn("sketch_width", explode(lit(widths)))
        .filter((col("bucket") - col("own_bucket")) % col("sketch_width") == 0)
        .groupBy("sketch_width", "item", "freq", "row_id")
        .agg(F.sum(col("sign") * col("counter")).alias("reading"))
        .groupBy("sketch_width", "item", "freq")
        .agg(integer_median_agg(col("reading")).alias("est_freq"))
        .groupBy("sketch_width")
        .agg(avg(_frequency_error()).alias("avg_rel_error"))
        .withColumn("target_met", col("avg_rel_error") <= target)
    )
    # An unpartitioned window is safe here: there is only one row per width.
    preceding_window = Window.orderBy("sketch_width").rowsBetween(
        Window.unboundedPreceding, -1
    )
    trials = errors.withColumn(
        "met_before", count_if("target_met").over(preceding_window)
    )
    return trials.filter(col("met_before") == 0).drop("met_before")
