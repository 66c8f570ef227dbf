"""Helpers for combining measures from multiple DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def create_single_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(0, 1, numPartitions=1).select(
        *(col.alias(name) for name, col in columns.items())
    )


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def _union_and_aggregate(
    by: Sequence[str], frames: Sequence[DataFrame], agg_template: str
) -> DataFrame:
    unioned = union_by_name(*frames)
    measure_cols = [f"`{name}`" for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(expr(f"{agg_template.format(col)} AS {col}") for col in measure_cols)
    )


def sum_by_key(by: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Sum all non-key columns per key across the DataFrames, using 0 where a key has no value.

    The result has a row for each key in any input. If ``by`` is empty, it always has exactly one.
    """
    return _union_and_aggregate(by, frames, "coalesce(sum({}), 0)")


def merge_by_key(by: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Merge DataFrames that have at most one row per key, with null where an input lacks the key."""
    return _union_and_aggregate(by, frames, "first({}, true)")


def with_group_total(
    rows: DataFrame,
    source: DataFrame,
    by: Sequence[str],
    agg_expr: Column,
    output_col: str,
) -> DataFrame:
    """Aggregate ``source`` per group with ``agg_expr`` and add it to ``rows`` as ``output_col``.

    ``rows`` is expected to have only a few rows per group.
    """
    totals = source.groupBy(*by).agg(agg_expr.alias(output_col))
    return (
        rows.join(totals, list(by))
        if by
        else rows.withColumn(output_col, totals.scalar())
    )
