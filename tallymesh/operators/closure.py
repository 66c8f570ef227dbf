"""Count the triangles that proposed links would close (triadic closure)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, expr, lit

from tallymesh.operators.graph import (
    Graph,
    join_vertex_attribute,
    symmetrize_edges,
    is_valid_edge,
    canonical_endpoints,
    canonicalize_edges,
)
from tallymesh.plans.combining import union_by_name
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Salting a vertex replicates its neighbours. Cap each pair's weight so a few cannot trigger it.
_MAX_PAIR_WEIGHT = 1000


def _deduplicate_pairs(graph: Graph, pairs: DataFrame) -> Snapshot:
    """Return distinct ``near, far, min_degree, max_degree`` rows; ``near`` has the lower degree."""
    distinct_pairs = canonicalize_edges(pairs).distinct()
    return snapshot(
        join_vertex_attribute(distinct_pairs, graph.degrees.table, "degree").selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS near",
            "if(src_degree <= dst_degree, dst, src) AS far",
            "least(src_degree, dst_degree) AS min_degree",
            "greatest(src_degree, dst_degree) AS max_degree",
        )
    )


def _find_hot_endpoints(pairs: DataFrame) -> HotKeys:
    """Find the ``near`` endpoints whose total neighbour fan-out is too large for one task."""
    fan_out = expr(f"sum(least(min_degree, {_MAX_PAIR_WEIGHT}) + 1) AS walked")
    return HotKeys.among(pairs.groupBy("near").agg(fan_out), ["near"], "walked")


def _expand_candidate_paths(
    pairs: Sized, hot_endpoints: HotKeys, neighbors: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Expand each pair to one row per ``neighbor`` of ``near``, with the path's closing edge.

    Both sides of the join can be skewed: a vertex may be in many pairs or have many neighbours.
    Each side is therefore salted on its own hot keys and replicated for those of the other side.
    """
    join_keys = ["near"]
    if pairs.is_small:
        paths = neighbors.join(broadcast(pairs.frame), join_keys)
    else:
        left = hubs.replicate(
            hot_endpoints.scatter(pairs.frame, join_keys, "pair_salt"),
            join_keys,
            "hub_salt",
        )
        right = hot_endpoints.replicate(
            hubs.scatter(neighbors, join_keys, "hub_salt"), join_keys, "pair_salt"
        )
        paths = left.join(right, [*join_keys, "pair_salt", "hub_salt"])
    return paths.select(
        *pairs.frame.columns, "neighbor", *canonical_endpoints("neighbor", "far")
    )


def _compute_pair_features(graph: Graph, pairs: Snapshot) -> Sized:
    """Return ``src, dst, min_degree, max_degree, is_edge, common_neighbors`` per distinct pair."""
    neighbors = symmetrize_edges(graph.edges.frame).withColumnRenamed("vertex", "near")
    hot_endpoints = HotKeys() if pairs.is_small else _find_hot_endpoints(pairs.frame)
    edges = Sized(graph.edges.frame.withColumn("closes", lit(True)), graph.edges.rows)
    hubs, hot_edges = graph.degrees.hubs, HotKeys()
    if hubs and not edges.is_small:
        # An edge closes at most one path per neighbour of the intermediate vertex, so only paths
        # through hubs can produce hot join keys.
        edges_to_hubs, _ = hubs.separate(neighbors, ["neighbor"])
        hot_edges = HotKeys.of(
            _expand_candidate_paths(pairs, hot_endpoints, edges_to_hubs, hubs),
            ["src", "dst"],
        )
    paths = skew_aware_join(
        _expand_candidate_paths(pairs, hot_endpoints, neighbors, hubs),
        edges,
        ["src", "dst"],
        "left",
        hot_edges,
    )
    pair_features = (
        union_by_name(paths, pairs.frame)
        .groupBy(*canonical_endpoints("near", "far"), "min_degree", "max_degree")
        .agg(
            (count_if(col("neighbor") == col("far")) > 0).alias("is_edge"),
            count("closes").alias("common_neighbors"),
        )
    )
    return Sized(pair_features, pairs.rows)


def closing_triangles(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``is_edge, common_neighbors, min_degree, max_degree`` to every row of ``pairs``.

    ``pairs`` has ``src``, ``dst`` and a caller-defined id. Pairs with two distinct endpoints are
    returned with ``src < dst``; for other rows, the added columns are null. Features are computed
    once per distinct pair by scanning the neighbours of its lower-degree endpoint.
    """
    graph = Graph.of(records)
    pair_features = _compute_pair_features(graph, _deduplicate_pairs(graph, pairs))
    is_valid = coalesce(is_valid_edge(), lit(False))
    other_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    valid_pairs = pairs.filter(is_valid).select(*other_cols, *canonical_endpoints())
    return union_by_name(
        skew_aware_join(valid_pairs, pair_features, ["src", "dst"]),
        pairs.filter(~is_valid),
    )
