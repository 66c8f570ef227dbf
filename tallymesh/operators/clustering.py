"""Exact triangle statistics per vertex, per edge and per graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, coalesce, col, desc, expr, lit, stack

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import pair_count, integer_divide, ratio
from tallymesh.operators.graph import Graph, canonical_endpoints
from tallymesh.operators.triangles import TriangleSearch
from tallymesh.plans.combining import union_by_name, sum_by_key, with_group_total
from tallymesh.plans.limits import Limits
from tallymesh.plans.ranking import top_k_per_group


def vertex_clustering(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, vertex, degree, triangles, clustering`` for every vertex with an edge.

    ``clustering`` is the local clustering coefficient: the fraction of the vertex's neighbour pairs
    that are adjacent. It is null for vertices of degree 1.
    """
    graph = Graph.of(records, by)
    partial_counts = TriangleSearch.of(graph).vertex_shares()
    counts = sum_by_key([*by, "vertex"], graph.degrees.table.frame, partial_counts)
    return counts.withColumn(
        "clustering", ratio(col("triangles"), pair_count(col("degree")))
    )


def transitivity(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, triangles, wedges, transitivity, avg_clustering`` for every graph with an edge.

    ``transitivity`` is the fraction of two-edge paths (wedges) that are closed. ``avg_clustering``
    is the mean over vertices of degree 2 or more. Both are null if there are no wedges.
    """
    closed_wedges = coalesce(F.sum("triangles"), lit(0))
    wedges = coalesce(F.sum(pair_count(col("degree"))), lit(0))
    return (
        vertex_clustering(records, by)
        .groupBy(*by)
        .agg(
            integer_divide(closed_wedges, 3).alias("triangles"),
            wedges.alias("wedges"),
            ratio(closed_wedges, wedges).alias("transitivity"),
            avg("clustering").alias("avg_clustering"),
        )
    )


def top_triangle_vertices(
    records: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find the top ``k`` vertices by triangle count, breaking ties by the smaller vertex id.

    Returns ``*by, vertex, vertex_rank, triangles, triangle_share``. ``triangle_share`` is the
    fraction of the graph's triangles that contain the vertex.
    """
    require_positive(k=k)
    partial_counts = TriangleSearch.of_records(records, by).vertex_shares()
    counts = sum_by_key([*by, "vertex"], partial_counts)
    top_vertices = top_k_per_group(
        counts, by, [desc("triangles"), asc("vertex")], k, "vertex_rank"
    )
    share = ratio(col("triangles"), integer_divide(col("corners"), 3))
    return with_group_total(
        top_vertices, counts, by, F.sum("triangles"), "corners"
    ).select(*by, "vertex", "vertex_rank", "triangles", share.alias("triangle_share"))


def edge_support(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, src, dst, triangles, overlap`` for every edge. Bridges have no triangles.

    ``overlap`` is the Jaccard similarity of the endpoints' neighbour sets, excluding the endpoints
    themselves. It is null if neither has another neighbour.
    """
    graph = Graph.of(records, by)
    stacked_edges = stack(lit(3), "low", "mid", "low", "high", "mid", "high")
    triangle_edges = (
        TriangleSearch.of(graph)
        .corners()
        .select(*by, stacked_edges.alias("src", "dst"))
        .select(*by, *canonical_endpoints(), lit(1).alias("triangles"))
    )
    other_edges = expr("src_degree + dst_degree - 2 AS other_edges")
    edges = graph.degrees.attach(graph.edges.frame).select(
        *by, "src", "dst", other_edges
    )
    overlap = ratio(col("triangles"), col("other_edges") - col("triangles"))
    # Repartition first: map-side aggregation would hold an entry for nearly every triangle edge
    # that a task finds.
    keys = [*by, "src", "dst"]
    num_partitions = Limits.of(edges).tasks_to_hold(graph.edges.rows)
    edge_totals = sum_by_key(
        keys, union_by_name(edges, triangle_edges).repartition(num_partitions, *keys)
    )
    return edge_totals.select(*keys, "triangles", overlap.alias("overlap"))
