"""Exact counts over tables with an integer ``item`` column.

Duplicate rows are counted. Optional ``by`` columns group a table into separate streams. Rows with
a null item or a null grouping key are excluded from all counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from tallymesh.arguments import LONG_MAX, require_positive, require_range
from tallymesh.functions.arithmetic import arrival_order_key, ratio
from tallymesh.plans.limits import Limits
from tallymesh.plans.ranking import top_k_per_group

_RANKS_PER_ROW = 10_000


def filter_valid_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null item or a null grouping key."""
    return items.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in (*by, "item")))


def in_range(lower: int, upper: int) -> Column:
    """Return the predicate ``lower <= item <= upper``."""
    require_range(lower, upper)
    return col("item").between(lower, upper)


def domain_size(lower: int, upper: int) -> Column:
    """Return the number of integers in ``[lower, upper]``, or null if it overflows a long."""
    size = upper - lower + 1
    return lit(size if size <= LONG_MAX else None).cast("long").alias("domain_size")


def filter_range(items: DataFrame, lower: int, upper: int) -> DataFrame:
    """Filter a batch or streaming DataFrame to items in the inclusive range."""
    return items.filter(in_range(lower, upper))


def _measures(arrival: Sequence[str]) -> list[Column]:
    agg_exprs = [count("*").alias("freq")]
    if arrival:
        order_key = arrival_order_key(*arrival) if len(arrival) > 1 else col(arrival[0])
        agg_exprs.append(F.min(order_key).alias("first_seen"))
    return agg_exprs


def item_frequencies(
    items: DataFrame, by: Sequence[str] = (), arrival: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each item.

    Columns: ``*by, item, freq``, plus ``first_seen`` if ``arrival`` is given. ``arrival`` names
    either one ordering column, or a timestamp and an ID that are combined by
    ``arrival_order_key``. ``first_seen`` is the minimum of that value.
    """
    return filter_valid_items(items, by).groupBy(*by, "item").agg(*_measures(arrival))


def item_counts(
    items: DataFrame, lower: int, upper: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count all items, the items in an inclusive range, and the distinct items in that range.

    Columns: ``*by, total_items, range_items, distinct_items, domain_size``.
    """
    # Collapse out-of-range items into one null group to minimise the shuffle.
    item_in_range = when(in_range(lower, upper), col("item")).alias("item")
    counts = filter_valid_items(items, by).groupBy(*by, item_in_range).count()
    range_count = when(col("item").isNotNull(), col("count"))
    return counts.groupBy(*by).agg(
        coalesce(F.sum("count"), lit(0)).alias("total_items"),
        coalesce(F.sum(range_count), lit(0)).alias("range_items"),
        count("item").alias("distinct_items"),
        domain_size(lower, upper),
    )


def _frequency_sort_order(freqs: DataFrame) -> list[Column]:
    tiebreakers = [desc("first_seen")] if "first_seen" in freqs.columns else []
    return [desc("freq"), *tiebreakers, asc("item")]


def top_k(freqs: DataFrame, k: int | Column, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent items of each stream, with a 1-based ``item_rank``.

    Ties never extend the result beyond ``k``. They are broken by the later ``first_seen``, if
    that column is present, and then by the smaller item.
    """
    return top_k_per_group(
        freqs, by, _frequency_sort_order(freqs), k, "item_rank"
    ).drop("first_seen")


def top_k_shares(
    items: DataFrame, k: int, by: Sequence[str] = (), arrival: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` items of each stream with their share of its rows.

    Columns: ``*by, item, item_rank, freq, item_share``.
    """
    require_positive(k=k)
    # Grouping sets compute the total in the same scan, as a null-item row that ranks first.
    grouped = filter_valid_items(items, by).groupingSets(
        [[*by, "item"], [*by]], *by, "item"
    )
    freqs = grouped.agg(*_measures(arrival))
    ranked = top_k_per_group(
        freqs,
        by,
        [col("item").isNotNull(), *_frequency_sort_order(freqs)],
        k + 1,
        "place",
    )
    total = first("freq").over(Window.partitionBy(*by).orderBy("place"))
    share = ratio(col("freq"), total).alias("item_share")
    rank = expr("place - 1 AS item_rank")
    return ranked.select(*by, "item", rank, "freq", share).filter("item IS NOT NULL")


def power_law_fit(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``ln freq = intercept - exponent * ln rank`` by least squares, with one point per item.

    Columns: ``*by, distinct_items, exponent, intercept``. The fit is null for a single point.
    Items are never sorted: ranks are derived from the item count per frequency, and ``n`` rows
    have at most ``sqrt(2 * n)`` distinct frequencies.
    """
    last_rank = F.sum("count").over(Window.partitionBy(*by).orderBy(desc("freq")))
    chunk_starts = sequence(
        col("last") - col("count") + 1, col("last"), lit(_RANKS_PER_ROW)
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, "last"))
    points = (
        freqs.groupBy(*by, "freq")
        .count()
        .withColumn("last", last_rank)
        .withColumn("start", explode(chunk_starts))
        .repartition(Limits.of(freqs).partitions, *by, "start")
        .select(*by, log("freq").alias("y"), explode(ranks).alias("rank"))
    )
    log_rank = log("rank")
    is_constant = (count("*") > 1) & (F.min("y") == F.max("y"))
    return points.groupBy(*by).agg(
        count("*").alias("distinct_items"),
        when(is_constant, 0.0).otherwise(-regr_slope("y", log_rank)).alias("exponent"),
        regr_intercept("y", log_rank).alias("intercept"),
    )
