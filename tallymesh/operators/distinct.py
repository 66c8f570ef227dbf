"""Approximate distinct counts over time using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tallymesh.operators.frequencies import filter_valid_items


def approx_distinct_items(
    items: DataFrame, day_col: str, by: Sequence[str] = (), precision: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct counts for each day with at least one item.

    Columns: ``*by, <day_col>, day_items, est_day_distinct, est_distinct_to_date``.

    Each day's Theta sketch retains its ``2**precision`` smallest item hashes, giving a standard
    error of 0.8% by default. Duplicates and row order do not affect the sketch. Cumulative counts
    merge the sketches, so the window holds only one sketch per day.
    """
    keys = [*by, day_col]
    daily_sketches = (
        filter_valid_items(items, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("day_items"),
            theta_sketch_agg("item", precision).alias("hashes"),
        )
    )
    cumulative = theta_union_agg("hashes", precision).over(
        Window.partitionBy(*by).orderBy(day_col)
    )
    return daily_sketches.select(
        *keys,
        "day_items",
        theta_sketch_estimate("hashes").alias("est_day_distinct"),
        theta_sketch_estimate(cumulative).alias("est_distinct_to_date"),
    )
