"""Top-k link recommendations for every vertex, ranked by number of common neighbours.

Every pair of a hub's neighbours forms a two-hop path, and there are too many to enumerate. Only
paths through non-hub vertices are enumerated, and each vertex has a bitmask of its adjacent hubs.
Candidates that share only hubs with a vertex tie on their count and rank by id, so the best ones
come first in the *posting lists*: for each subset of hubs (the ``roll`` column), the sorted
vertices adjacent to all of them.

Non-hub paths are not expanded into rows either. Each vertex receives the packed adjacency lists of
its neighbours, and the task emits only its top candidates. The few *high-fanout* vertices, whose
input would be too large for one task, have their paths counted with a shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
)

from tallymesh.arguments import require_positive
from tallymesh.functions import neighbor_lists
from tallymesh.operators.graph import Graph, symmetrize_edges
from tallymesh.plans.combining import union_by_name, sum_by_key
from tallymesh.plans.limits import Limits
from tallymesh.plans.pairs import BLOCK_SIZE, block_pairs, split_into_blocks
from tallymesh.plans.ranking import with_row_number, top_k_per_group
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

_MASK_BITS = 62
_POWERS = f"array({', '.join(f'{1 << bit}L' for bit in range(_MASK_BITS + 1))})"

# Number of packed list entries that use about as much memory as one row during a sort.
_ENTRIES_PER_ROW = 16


def _build_hub_masks(graph: Graph, k: int) -> Sized:
    """Return ``vertex, degree, is_hub, mask``, using the hub count that generates the fewest rows."""
    degrees = graph.degrees.table
    top_vertices = top_k_per_group(
        degrees.frame, (), [desc("degree"), asc("vertex")], _MASK_BITS, "place"
    )
    hub_bits = broadcast(
        top_vertices.selectExpr("vertex", "shiftleft(1L, place - 1) AS bit")
    )
    hub_arcs = symmetrize_edges(graph.edges.frame).join(hub_bits, "vertex")
    masks = hub_arcs.groupBy(col("neighbor").alias("vertex")).agg(
        bit_or("bit").alias("mask")
    )
    with_masks = degrees.frame.join(masks, "vertex", "left").join(
        hub_bits, "vertex", "left"
    )
    vertices = snapshot(with_masks.fillna(0, ["mask", "bit"])).frame

    hub_sets = f"explode(transform({_POWERS}, power -> power - 1)) AS hubs"
    path_cost = "if(bit & hubs = 0, paths, 0)"
    posting_cost = f"{k + 2} * (pow(2, bit_count(mask & hubs)) - 1) * vertices"
    mask_totals = sum_by_key(
        ["mask", "bit"],
        vertices.selectExpr("mask", "bit", "pow(degree, 2) paths", "1 vertices"),
    )
    by_hub_set = mask_totals.selectExpr("*", hub_sets).groupBy("hubs")
    costs = by_hub_set.agg(expr(f"sum({path_cost} + {posting_cost})"))
    hub_mask = min(costs.collect(), key=lambda row: (row[1], row[0]), default=[0])[0]
    return Sized(vertices, degrees.rows).select(
        "vertex",
        "degree",
        f"bit & {hub_mask}L <> 0 AS is_hub",
        f"mask & {hub_mask}L AS mask",
    )


def _explode_submasks(mask_col: str) -> Column:
    """Explode a bitmask into one row per non-empty submask, in the ``roll`` column."""
    extend_subsets = "(sets, bit) -> concat(sets, transform(sets, old -> old | bit))"
    subsets = f"aggregate(filter({_POWERS}, bit -> bit & {mask_col} > 0), array(0L), {extend_subsets})"
    return expr(f"explode(array_remove({subsets}, 0L)) AS roll")


def _find_hub_only_candidates(vertices: Sized, arcs: DataFrame, k: int) -> DataFrame:
    """Find candidates through shared hubs, returning ``vertex, candidate, common``.

    The result includes at least the first ``k`` non-neighbours in each of a vertex's posting lists.
    """
    entries = vertices.frame.filter("mask > 0").select(
        "vertex", "degree", "mask", _explode_submasks("mask")
    )
    postings = snapshot(
        with_row_number(
            entries, ["roll"], "vertex", "place", HotKeys.of(entries, ["roll"])
        )
    )

    # The first non-neighbours start the list or closely follow the vertex itself or a neighbour.
    shared_hub_arcs = arcs.selectExpr("*", "mask & neighbor_mask AS shared").filter(
        "shared > 0"
    )
    neighbor_keys = shared_hub_arcs.select(
        "vertex", "degree", "mask", "neighbor", _explode_submasks("shared")
    )
    neighbor_positions = skew_aware_join(
        neighbor_keys,
        postings.select("vertex AS neighbor", "roll", "place"),
        ["neighbor", "roll"],
    )
    start_positions = union_by_name(
        postings.frame.withColumn("place", lit(0)), postings.frame, neighbor_positions
    )
    next_positions = expr(f"explode(sequence(place + 1, place + {k})) AS place")
    candidate_keys = start_positions.filter(f"place <= degree + {k}").select(
        "vertex", "mask", "roll", next_positions
    )
    candidate_lookup = postings.select(
        "roll", "place", "vertex AS candidate", "mask AS candidate_mask"
    )
    candidates = skew_aware_join(candidate_keys, candidate_lookup, ["place", "roll"])
    return candidates.selectExpr(
        "vertex", "candidate", "bit_count(mask & candidate_mask) AS common"
    )


def _build_adjacency_blocks(vertices: Sized, arcs: Sized, hot: HotKeys) -> Snapshot:
    """Split non-hub adjacency lists into blocks, returning ``group, blocks, members, packed``."""
    high_degree = vertices.frame.filter(f"is_hub OR degree > {BLOCK_SIZE}").drop("mask")
    non_hub_arcs = skew_aware_join(
        arcs.frame, snapshot(high_degree), ["vertex"], "left", hot
    ).filter("is_hub IS NOT TRUE")
    member_expr = "struct(neighbor AS id, neighbor_mask AS mask) AS member"
    members = non_hub_arcs.selectExpr(
        "vertex AS group", "coalesce(degree, 1) AS size", member_expr
    )
    blocks = split_into_blocks(
        members, BLOCK_SIZE, Limits.of(members).tasks_to_hold(arcs.rows)
    )
    sorted_blocks = blocks.withColumn("members", sort_array("members"))
    packed = sorted_blocks.withColumn(
        "packed", arrow_udf(neighbor_lists.pack, "binary")("members")
    )
    path_count = expr("coalesce(sum(blocks * size(members) * size(members)), 0)")
    return snapshot(packed, paths=path_count)


def _replicate_blocks_to_members(adjacency: DataFrame, payload_col: str) -> DataFrame:
    """Copy every block of an adjacency list to each member, as ``vertex, mask, <payload_col>``."""
    single_block = adjacency.filter("blocks = 1 AND size(members) > 1").select(
        "members", payload_col
    )
    multi_block = block_pairs(adjacency.filter("blocks > 1"), "members", payload_col)
    replicated = union_by_name(single_block.toDF("left", "right"), multi_block).select(
        inline("left"), "right"
    )
    return replicated.toDF("vertex", "mask", payload_col)


def _top_candidates_by_paths(
    adjacency: Snapshot, high_fanout: Sized, hot: HotKeys, k: int
) -> DataFrame:
    """Find each vertex's top ``k`` candidates in the adjacency lists of its neighbours.

    Returns ``vertex, candidate, common``. High-fanout vertices are skipped.
    """
    own_blocks = adjacency.frame.selectExpr(
        "group AS vertex", "0L AS mask", "packed", "true AS is_own"
    )
    vertex_blocks = union_by_name(
        _replicate_blocks_to_members(adjacency.frame, "packed").withColumn(
            "is_own", lit(False)
        ),
        own_blocks,
    )
    num_partitions = Limits.of(own_blocks).tasks_to_hold(
        adjacency.stats["paths"] // _ENTRIES_PER_ROW + 4 * adjacency.rows
    )
    kernel = partial(neighbor_lists.top_k_non_neighbors, k=k)
    return (
        skew_aware_join(vertex_blocks, high_fanout, ["vertex"], "anti", hot)
        .repartition(num_partitions, "vertex")
        .sortWithinPartitions("vertex")
        .mapInArrow(kernel, "vertex long, candidate long, common long")
    )


def _expand_high_fanout_paths(
    adjacency: Snapshot, high_fanout: Sized, hot: HotKeys
) -> DataFrame:
    """Emit one row per non-hub two-hop path from a high-fanout vertex.

    Returns ``vertex, candidate, common, paths``, where ``common`` is the number of shared hubs.
    """
    vertex_blocks = skew_aware_join(
        _replicate_blocks_to_members(adjacency.frame, "members"),
        high_fanout,
        ["vertex"],
        "semi",
        hot,
    )
    paths = vertex_blocks.select("vertex", "mask", explode("members").alias("far"))
    shared_hubs = "bit_count(mask & far.mask) AS common"
    return paths.selectExpr("vertex", "far.id AS candidate", shared_hubs, "1 AS paths")


def link_recommendations(records: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the top ``k`` new links for each vertex.

    Returns ``vertex, candidate, candidate_rank, common_neighbors``. Candidates share a neighbour
    with the vertex but are not adjacent to it. Ties are broken by ascending candidate id. The
    result is exact, including for hubs.
    """
    require_positive(k=k)
    graph = Graph.of(records)
    vertices = _build_hub_masks(graph, k)
    hot = graph.degrees.hubs
    hub_neighbors = snapshot(vertices.frame.filter("mask > 0").drop("is_hub"))
    neighbor_masks = hub_neighbors.select("vertex AS neighbor", "mask AS neighbor_mask")
    symmetric_edges = skew_aware_join(
        symmetrize_edges(graph.edges.frame), neighbor_masks, ["neighbor"], "left", hot
    )
    arcs = snapshot(symmetric_edges.fillna(0, ["neighbor_mask"]))
    arcs_with_masks = skew_aware_join(
        arcs.frame.filter("neighbor_mask > 0"), hub_neighbors, ["vertex"], hot=hot
    )
    shared_hub_arcs = snapshot(arcs_with_masks.filter("mask & neighbor_mask > 0")).frame

    adjacency = _build_adjacency_blocks(vertices, arcs, hot)
    loads = adjacency.frame.selectExpr(
        "explode(members.id) vertex", "blocks * size(members) load"
    )
    exceeds_limit = col("load") > Limits.of(loads).hot_key_rows
    overloaded = union_by_name(
        sum_by_key(["vertex"], loads).filter(exceeds_limit),
        vertices.frame.filter("is_hub"),
    )
    high_fanout = snapshot(overloaded.select("vertex").distinct())

    existing_links = union_by_name(
        shared_hub_arcs,
        skew_aware_join(arcs.frame, high_fanout, ["vertex"], "semi", hot),
    )
    scored = (
        union_by_name(
            _top_candidates_by_paths(adjacency, high_fanout, hot, k),
            _expand_high_fanout_paths(adjacency, high_fanout, hot),
            _find_hub_only_candidates(hub_neighbors, shared_hub_arcs, k),
            existing_links.selectExpr("vertex", "neighbor AS candidate", "1 AS links"),
        )
        .filter("vertex <> candidate")
        .groupBy("vertex", "candidate")
        .agg(
            expr("count(paths) + max(common) common_neighbors"),
            count("links").alias("links"),
        )
        .filter("links = 0")
    )
    order_by = [desc("common_neighbors"), asc("candidate")]
    top_candidates = top_k_per_group(scored, ["vertex"], order_by, k, "candidate_rank")
    return top_candidates.select(
        "vertex", "candidate", "candidate_rank", "common_neighbors"
    )
