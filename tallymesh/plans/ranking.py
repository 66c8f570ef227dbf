"""Per-group ranking that avoids sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallymesh.arguments import require_positive
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import snapshot
from tallymesh.plans.skew import HotKeys


def _row_number(by: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_col``.

    ``order_by`` must define a total order. Each task keeps only its local top ``k`` rows per group
    before the final ranking. If ``by`` is non-empty, ``k`` may be a column of per-group limits.
    """
    if not isinstance(k, Column):
        require_positive(k=k)
    group_limit = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    elif isinstance(k, Column) or k > group_limit:
        # Spark only pushes down the window group limit for a constant k up to this threshold.
        salt = pmod(xxhash64(*rows.columns), lit(Limits.of(rows).partitions))
        rows = (
            rows.withColumn("_share", salt)
            .withColumn(rank_col, _row_number([*by, "_share"], order_by))
            .filter(col(rank_col) <= k)
            .drop("_share", rank_col)
        )
    return rows.withColumn(rank_col, _row_number(by, order_by)).filter(
        col(rank_col) <= k
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order_by: str, output_col: str, hot: HotKeys
) -> DataFrame:
    """Add a 1-based, 64-bit row number per group as ``output_col``, ordered by ``order_by``.

    Groups with a hot key are range-partitioned. Each range is numbered independently, then offset
    by the row count of the preceding ranges.
    """
    hot_df, non_hot_df = hot.separate(rows, by)
    numbered_df = non_hot_df.withColumn(
        output_col, _row_number(by, [order_by]).cast("long")
    )
    if not hot:
        return numbered_df

    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    partitioned_df = snapshot(
        hot_df.repartitionByRange(Limits.of(rows).partitions, *by, order_by)
        .sortWithinPartitions(*by, order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).frame
    range_keys = [*by, "_range"]
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*range_keys, (cumulative_rows - col("_last")).alias("_shift"))
    )
    # Safe to broadcast: groups and ranges are sorted, so there are fewer than groups + ranges rows.
    joined_df = partitioned_df.join(broadcast(offsets_df), range_keys)
    return numbered_df.unionByName(
        joined_df.select(
            *rows.columns, (col("_serial") + col("_shift")).alias(output_col)
        )
    )
