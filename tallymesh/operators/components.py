"""Connected components by iterative local contraction.

Each task merges the nodes connected by its own links. Nodes that appear in several tasks link
their local roots, and those links form the next, smaller graph. With new random priorities at each
level, a constant fraction of the nodes is eliminated in expectation, so even a single long chain
needs only a logarithmic number of levels. See Lacki, Mirrokni and Wlodarczyk, "Connected
Components at Scale via Local Contractions", 2018.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallymesh.functions import kernels
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import skew_aware_join


def _random_priority(node_col: str, level: int) -> Column:
    """Return a pseudorandom priority for each node.

    Priorities are unique because xxHash64 is a bijection in its last 64-bit argument.
    """
    return xxhash64(lit(level), node_col)


def _contract_links(links: DataFrame, level: int) -> Snapshot:
    """Return each node's local roots as ``node, roots``, with at most one per chunk of links."""
    kernel = partial(kernels.find_local_roots, rows=Limits.of(links).task_rows)
    # Sort to keep chunks deterministic across task retries. Otherwise roots from different
    # attempts could mix in the shuffle and split a component.
    sorted_links = links.select("a", "b").sortWithinPartitions("a", "b")
    ranked = sorted_links.withColumns(
        {f"{col}_rank": _random_priority(col, level) for col in "ab"}
    )
    local_roots = ranked.mapInArrow(kernel, "node long, root long")
    by_node = local_roots.repartition("node").groupBy("node")
    roots = by_node.agg(sort_array(collect_set("root")).alias("roots"))
    return snapshot(roots, ties=F.sum(size("roots") - 1))


def _link_local_roots(contracted: Snapshot, level: int) -> DataFrame:
    """Return the links between local roots, clustered by their higher-priority endpoint.

    Range partitioning on both endpoints still spreads a hub's links across several tasks.
    """
    links = contracted.frame.select(
        F.col("roots")[0].alias("a"), explode("roots").alias("b")
    )
    a_is_higher = _random_priority("a", level) > _random_priority("b", level)
    oriented = links.filter(F.col("a") != F.col("b")).select(
        when(a_is_higher, F.col("a")).otherwise(F.col("b")).alias("a"),
        when(a_is_higher, F.col("b")).otherwise(F.col("a")).alias("b"),
    )
    num_partitions = math.ceil(contracted.stats["ties"] / Limits.of(links).task_rows)
    return oriented.distinct().repartitionByRange(num_partitions, "a", "b")


def connected_components(links: DataFrame) -> Sized:
    """Compute connected components from links ``a, b`` between 64-bit node IDs.

    Columns: ``node, component``. Each component is identified by one of its nodes.
    """
    levels = [_contract_links(links, 0)]
    while levels[-1].stats["ties"]:
        levels.append(
            _contract_links(_link_local_roots(levels[-1], len(levels)), len(levels))
        )

    resolved: Sized | None = None
    for level in reversed(levels):
        nodes = level.frame.select("node", F.col("roots")[0].alias("component"))
        if resolved:
            component_mapping = resolved.renamed(component="merged").renamed(
                node="component"
            )
            nodes = skew_aware_join(nodes, component_mapping, ["component"], "left")
            nodes = nodes.select(
                "node", coalesce("merged", "component").alias("component")
            )
        resolved = Sized(nodes, level.rows)
    return resolved
