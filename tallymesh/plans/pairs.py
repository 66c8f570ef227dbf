"""Blocked self-joins that generate all pairs within groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BLOCK_SIZE = 256


def split_into_blocks(
    members_df: DataFrame, block_size: int, tasks: int | None = None
) -> DataFrame:
    """Split each group into blocks of about ``block_size`` members.

    ``members_df`` has columns ``group``, ``size`` (the group size) and a distinct ``member``. If
    ``tasks`` is set, the input is repartitioned into that many partitions before aggregation.
    Returns ``group``, ``blocks`` (the block count), ``own`` (the block ID) and ``members``.
    """
    num_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("member"), num_blocks)
    assigned_df = (
        members_df.repartition(tasks, "group", num_blocks, block_id)
        if tasks
        else members_df
    )
    assigned_df = assigned_df.select(
        "group", num_blocks.alias("blocks"), block_id.alias("own"), "member"
    )
    return assigned_df.groupBy("group", "blocks", "own").agg(
        collect_list("member").alias("members")
    )


def block_pairs(blocks_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Self-join the output of ``split_into_blocks`` into all ordered block pairs per group.

    Returns ``left_col`` of the first block as ``left`` and ``right_col`` of the second as ``right``.
    """
    other_block_id = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    replicated_df = blocks_df.withColumn("other", other_block_id)
    join_keys = ["group", "left_block", "right_block"]
    left_df = replicated_df.select("group", "own", "other", left_col).toDF(
        *join_keys, "left"
    )
    right_df = replicated_df.select("group", "other", "own", right_col).toDF(
        *join_keys, "right"
    )
    # Force a sort-merge join: a broadcast would skip the shuffle that distributes the block pairs.
    return left_df.join(right_df.hint("merge"), join_keys).select("left", "right")


def pairs_within_groups(
    members_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all ordered member pairs in each group as ``one, other``, including self-pairs.

    ``members_df`` has columns ``group``, ``size`` (the group size) and a distinct ``member``.
    Groups are split into blocks of about ``block_size`` and shuffled by block pair, so no single
    task has to process a large group.
    """
    return (
        block_pairs(split_into_blocks(members_df, block_size), "members", "members")
        .select(explode("left").alias("one"), "right")
        .select("one", explode("right").alias("other"))
    )
