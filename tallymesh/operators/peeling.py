"""Iterative peeling for k-core and k-truss decomposition.

The input is a table of groups, with one column per 64-bit member id. A member's support is its
number of active groups, and a group is active until one of its members is removed. For a k-core,
groups are edges and members are vertices; for a k-truss, they are triangles and edges. A member's
*level* is the highest support threshold at which it is retained, and a group's *floor* is the
minimum level of its members.

Groups are partitioned into bounded-size blocks that co-locate related groups. In each iteration, a
block is peeled to a local fixed point, given upper bounds on its members' levels, and reports the
floors of its groups. These tighten the bounds, and only the affected blocks are recomputed. A
cascade of removals therefore costs one iteration per block boundary crossed, not one per removal.
See Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymesh.arguments import LONG_MAX
from tallymesh.functions import kernels
from tallymesh.operators.components import connected_components
from tallymesh.plans.combining import union_by_name
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, Snapshot, snapshot, temporary_snapshots
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Repartitioning costs several iterations, so the interval grows by this factor each time.
_REPARTITION_BACKOFF = 8

# The largest h such that h of a member's groups have a floor of h or more.
_H_INDEX = """
aggregate(
    sort_array(tallies, false),
    named_struct('seen', 0L, 'h', 0L),
    (so_far, tally) -> named_struct(
        'seen', so_far.seen + tally.groups,
        'h', greatest(so_far.h, least(tally.floor, so_far.seen + tally.groups))
    )
).h"""


def _explode_members(
    groups: DataFrame, member_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    return groups.selectExpr(
        f"explode(array({', '.join(member_cols)})) AS member", *extra_cols
    )


def with_component_ids(groups: DataFrame, member_cols: Sequence[str]) -> Snapshot:
    """Add ``part``, the connected component id. Groups are connected if they share a member."""
    *other_cols, last_col = member_cols
    edges = (
        _explode_members(groups, other_cols, last_col)
        .select(last_col, "member")
        .toDF("a", "b")
    )
    components = connected_components(edges).renamed(
        node=other_cols[0], component="part"
    )
    return snapshot(skew_aware_join(groups, components, [other_cols[0]]))


def _partition_into_blocks(groups: Sized, member_cols: Sequence[str]) -> Snapshot:
    """Range-partition groups into blocks, returning ``block, *member_cols``.

    A component (``part``) stays in one block if it fits; otherwise it is split by member id.
    """
    limits = Limits.of(groups.frame)
    # Blocks are half full on average, leaving headroom for whole components and sampling error.
    # Member bounds are loaded with the block, so a group counts as one row per pair of members.
    weighted_rows = 2 * groups.rows * math.comb(len(member_cols), 2)
    num_blocks = max(
        limits.tasks_for(groups.rows), math.ceil(weighted_rows / limits.task_rows)
    )
    df, range_keys = groups.frame, [least(*member_cols), xxhash64(*member_cols)]
    if "part" in df.columns:
        large_components = (
            df.groupBy("part").count().filter(col("count") > groups.rows / num_blocks)
        )
        df = skew_aware_join(df, Sized(large_components, num_blocks), ["part"], "left")
        range_keys = [
            "part",
            *(when(col("count").isNotNull(), key) for key in range_keys),
        ]
    partitioned = df.repartitionByRange(num_blocks, *range_keys)
    return snapshot(
        partitioned.select(spark_partition_id().alias("block"), *member_cols)
    )


def _bounds(tallies: DataFrame, lowest: int) -> DataFrame:
    """Aggregate ``member, floor, groups, block`` rows into ``member, tallies, support, level``."""
    tallies_agg = collect_list(struct("floor", "groups", "block")).alias("tallies")
    by_member = tallies.repartition("member").groupBy("member")
    aggregated = by_member.agg(tallies_agg, F.sum("groups").alias("support"))
    with_h_index = aggregated.withColumn("h", expr(_H_INDEX))
    return with_h_index.selectExpr("* EXCEPT (h)", f"if(h < {lowest}, 0, h) AS level")


def _refine_bounds(
    blocks: DataFrame,
    member_cols: Sequence[str],
    lowest: int,
    highest: int,
    max_iterations: float,
) -> Snapshot:
    """Tighten the level bounds until no block is ``stale`` or ``max_iterations`` is reached.

    Levels below ``lowest`` are set to 0, and levels are capped at ``highest``.
    """

    def peel_block(key: tuple, groups: pa.Table, bounds: pa.Table) -> pa.Table:
        tallies = kernels.peel(groups, member_cols, bounds, lowest, highest)
        return tallies.append_column("block", pa.repeat(key[0], len(tallies)))

    def materialize_bounds(bounds: DataFrame) -> tuple[Snapshot, list[int]]:
        """Return a snapshot of the bounds and the ids of blocks that assumed higher bounds."""
        stale_expr = "filter(tallies, tally -> tally.floor > level).block AS stale"
        materialized = snapshot(
            bounds.selectExpr("*", stale_expr), stale=count_if(size("stale") > 0)
        )
        stale_rows = materialized.frame.select(explode("stale")).distinct().collect()
        return materialized, [block_id for (block_id,) in stale_rows]

    by_member_block = _explode_members(blocks, member_cols, "block").groupBy(
        "member", "block"
    )
    initial_tallies = by_member_block.agg(
        count("*").alias("groups"), expr(f"{highest}L AS floor")
    )
    state, stale_blocks = materialize_bounds(_bounds(initial_tallies, lowest))
    while stale_blocks and max_iterations > 0:
        stale_filter = f"block IN ({', '.join(map(str, stale_blocks))})"
        is_affected = expr(f"exists(tallies, tally -> tally.{stale_filter})")
        affected_members = state.frame.filter(is_affected)
        tallies = affected_members.selectExpr(
            "member", "level", "support", "inline(tallies)"
        )
        bounds_by_block = tallies.filter(stale_filter).drop("floor").groupBy("block")
        new_tallies = (
            blocks.filter(stale_filter)
            .groupBy("block")
            .cogroup(bounds_by_block)
            .applyInArrow(peel_block, "member long, floor long, groups long, block int")
        )
        new_bounds = _bounds(
            union_by_name(new_tallies, tallies.filter(f"NOT {stale_filter}")), lowest
        )
        prev_state = state
        max_iterations = max_iterations - 1
        state, stale_blocks = materialize_bounds(
            union_by_name(
                new_bounds, prev_state.frame.filter(~is_affected).drop("stale")
            )
        )
        prev_state.release()
    return state


def peel(
    groups: Sized, member_cols: Sequence[str], min_support: int, patience: int
) -> DataFrame:
    """Return ``member, support`` for the largest set of members that all meet ``min_support``.

    Removals split the groups into connected components. If peeling has not converged after
    ``patience`` iterations, the remaining groups are repartitioned by component.
    """
    while True:
        with temporary_snapshots() as scope:
            blocks = _partition_into_blocks(groups, member_cols).frame
            state = _refine_bounds(
                blocks, member_cols, min_support, min_support, patience
            )
            active_members = state.frame.filter("level > 0").select("member", "support")
            if not state.stats["stale"]:
                scope.keep(state)
                return active_members
            hot_keys = HotKeys.among(state.frame, ["member"], "support")
            for member_col in member_cols:
                active_ids = Sized(
                    active_members.select(col("member").alias(member_col)), state.rows
                )
                blocks = skew_aware_join(
                    blocks, active_ids, [member_col], "semi", hot_keys
                )
            remaining_groups = with_component_ids(
                snapshot(blocks.select(*member_cols)).frame, member_cols
            )
            groups, patience = (
                scope.keep(remaining_groups),
                patience * _REPARTITION_BACKOFF,
            )


def peel_levels(groups: Sized, member_cols: Sequence[str]) -> DataFrame:
    """Return ``member, level``: the largest ``min_support`` at which ``peel`` keeps each member."""
    with temporary_snapshots() as scope:
        state = scope.keep(
            _refine_bounds(
                _partition_into_blocks(groups, member_cols).frame,
                member_cols,
                1,
                LONG_MAX,
                math.inf,
            )
        )
    return state.frame.select("member", "level")
