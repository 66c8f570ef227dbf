"""Dense subgraph detection: k-cores, k-trusses and triangle-connected communities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, min_by, stack, xxhash64

from tallymesh.arguments import require_integer, require_positive
from tallymesh.operators.components import connected_components
from tallymesh.operators.graph import Graph, vertex_degrees
from tallymesh.operators.peeling import peel, peel_levels, with_component_ids
from tallymesh.operators.triangles import TRIANGLE_EDGES, TriangleSearch
from tallymesh.plans.scratch import Sized, snapshot
from tallymesh.plans.skew import skew_aware_join


def k_core(records: DataFrame, k: int) -> DataFrame:
    """Return the k-core, the maximal subgraph in which every vertex has at least ``k`` neighbours.

    Columns: ``vertex, degree, core_degree``.
    """
    require_positive(k=k)
    edges = Graph.of(records).edges
    # Cores usually stay connected and converge quickly, so splitting into components only pays
    # off for long chains.
    core = peel(edges, ["src", "dst"], k, patience=16).toDF("vertex", "core_degree")
    return vertex_degrees(edges.frame).join(core, "vertex")


def k_truss(records: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the k-truss, the maximal subgraph with at least ``k - 2`` triangles on every edge.

    Columns: ``*by, src, dst, triangles``. Triangles are enumerated once, and peeling uses only
    that list.
    """
    require_integer(k=k)
    if k < 3:
        raise ValueError(
            f"k must be at least 3, since every edge is in the 2-truss; got {k}"
        )
    graph = Graph.with_edge_ids(records, by)
    triangles = snapshot(
        TriangleSearch.of(graph).sides("edge_id").select(*TRIANGLE_EDGES)
    )
    # Split into components early: the low-support edges that connect dense regions are removed first.
    truss = peel(triangles, TRIANGLE_EDGES, k - 2, patience=2).toDF(
        "edge_id", "triangles"
    )
    return graph.edges.frame.join(truss, "edge_id").drop("edge_id")


def truss_numbers(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each edge's truss number, the largest ``k`` whose k-truss contains it (at least 2).

    Columns: ``*by, src, dst, truss``.
    """
    graph = Graph.with_edge_ids(records, by)
    triangles = snapshot(TriangleSearch.of(graph).sides("edge_id"))
    if by:
        partitioned = Sized(
            triangles.frame.withColumn("part", xxhash64(*by)), triangles.rows
        )
    else:
        partitioned = with_component_ids(triangles.frame, TRIANGLE_EDGES)
    levels = peel_levels(partitioned, TRIANGLE_EDGES).withColumnRenamed(
        "member", "edge_id"
    )
    truss_number = (coalesce("level", lit(0)) + 2).cast("int")
    edges_with_level = graph.edges.frame.join(levels, "edge_id", "left")
    return edges_with_level.select(*by, "src", "dst", truss_number.alias("truss"))


def triangle_communities(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group edges into communities of triangles connected by shared edges.

    Columns: ``*by, src, dst``, the community's smallest edge as ``community_src,
    community_dst``, and its edge count, ``community_edges``.
    """
    graph = Graph.with_edge_ids(records, by)
    edge_pairs = stack(lit(2), "mid_high", "low_mid", "mid_high", "low_high")
    links = TriangleSearch.of(graph).sides("edge_id").select(edge_pairs.alias("a", "b"))
    components = connected_components(links).renamed(node="edge_id").frame
    members = snapshot(graph.edges.frame.join(components, "edge_id"))
    # Edge IDs follow edge order, so taking the minimum ID avoids the sort that min(struct) needs.
    communities = members.frame.groupBy("component").agg(
        min_by("src", "edge_id").alias("community_src"),
        min_by("dst", "edge_id").alias("community_dst"),
        count("*").alias("community_edges"),
    )
    labeled = skew_aware_join(
        members.frame, Sized(communities, members.rows // 3), ["component"]
    )
    return labeled.drop("component", "edge_id")
