"""Approximate range counts from compact summaries built before the query ranges are known.

Each summary is a KLL sketch, which compares items as exact 64-bit integers, can be merged across
tasks, and is accurate regardless of row order. See Karnin, Lang and Liberty, "Optimal Quantile
Approximation in Streams", 2016.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, kll_sketch_agg_bigint

from tallymesh.operators.frequencies import filter_valid_items
from tallymesh.plans.scratch import Sized
from tallymesh.plans.skew import skew_aware_join

# With these settings, a sketch retains about 6,000 items and count error is below 0.4% of all rows.
_SKETCH_SIZE = 2000
_QUANTILES = 1000


def range_summaries(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one mergeable KLL sketch per group, returning ``*by, total_items, summary``."""
    sketch_agg = kll_sketch_agg_bigint(col("item").cast("long"), _SKETCH_SIZE).alias(
        "summary"
    )
    return (
        filter_valid_items(items, by)
        .groupBy(*by)
        .agg(count("*").alias("total_items"), sketch_agg)
    )


def estimate_range_counts(
    summaries: DataFrame, queries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``total_items, est_range_items`` to each ``*by, range_left, range_right`` query.

    Bounds are inclusive. Both added columns are 0 for a group with no summary, and null if a key
    or a bound is null or the bounds are reversed.
    """
    ranks = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    quantiles = F.expr(
        f"kll_sketch_get_quantile_bigint(summary, array({ranks})) AS quantiles"
    )
    quantile_lookup = Sized(
        summaries.select(*by, "total_items", quantiles), summaries.count() * _QUANTILES
    )
    num_in_range = (
        "size(filter(quantiles, item -> item BETWEEN range_left AND range_right))"
    )
    is_valid = " AND ".join(
        ["range_left <= range_right", *(f"`{key}` IS NOT NULL" for key in by)]
    )
    output_exprs = {
        "total_items": "total_items",
        "est_range_items": f"bigint(round({num_in_range} / {_QUANTILES} * total_items))",
    }
    return skew_aware_join(queries, quantile_lookup, by, "left").selectExpr(
        *(f"`{name}`" for name in queries.columns),
        *(
            f"if({is_valid}, nvl({expr}, 0), NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )
