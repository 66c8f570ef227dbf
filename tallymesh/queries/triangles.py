"""Queries for exact triangle counts and derived graph metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.colorings import AffineColoring, RandomColoring
from tallymesh.operators import (
    baskets,
    closure,
    clustering,
    recommendations,
    subgraphs,
    triangles,
)
from tallymesh.queries import sql
from tallymesh.queries.inputs import COLORING_COEFFICIENTS, write_and_reload
from tallymesh.sources.tables import read_table


def count_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of a graph with hubs."""
    return triangles.count_triangles(read_table(spark, data_dir, "graph_edges"))


TRIANGLE_COUNT_SQL = f"""
WITH {sql.TRIANGLES}
SELECT (SELECT count(*) FROM degrees) AS vertices,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM triangles) AS triangles"""


def count_triangles_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices, edges and triangles per graph, for graphs of widely varying sizes."""
    return triangles.count_triangles(
        read_table(spark, data_dir, "keyed_edges"), ["graph_id"]
    )


TRIANGLE_COUNT_BY_GRAPH_SQL = f"""
WITH {sql.KEYED_GRAPHS}
SELECT graph_id,
    (SELECT count(*) FROM degrees WHERE graph_id = g.graph_id) AS vertices,
    (SELECT count(*) FROM edges WHERE graph_id = g.graph_id) AS edges,
    (SELECT count(*) FROM triangles WHERE graph_id = g.graph_id) AS triangles
FROM (SELECT DISTINCT graph_id FROM keyed_edges WHERE graph_id IS NOT NULL) g"""


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per triangle for downstream analysis."""
    triangles_df = triangles.list_triangles(read_table(spark, data_dir, "graph_edges"))
    return write_and_reload(triangles_df, "triangles")


TRIANGLE_LIST_SQL = f"WITH {sql.TRIANGLES} SELECT v1, v2, v3 FROM triangles"


def triangles_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles grouped by the colours of their three vertices."""
    coloring = AffineColoring(4, COLORING_COEFFICIENTS)
    return subgraphs.triangles_by_color_triple(
        read_table(spark, data_dir, "graph_edges"), coloring
    )


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {sql.TRIANGLES},
colored AS (
    SELECT list_sort([{sql.color("v1", 4)}, {sql.color("v2", 4)}, {sql.color("v3", 4)}]) AS triple
    FROM triangles
)
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, count(*) AS triangles
FROM colored GROUP BY ALL"""


def exact_triangles_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles independently in each colour-triple subgraph and sum the counts."""
    records = read_table(spark, data_dir, "graph_edges")
    return subgraphs.exact_triangles_by_colors(
        records, RandomColoring(3), replicate=True
    )


TRIANGLE_TOTAL_SQL = f"WITH {sql.TRIANGLES} SELECT count(*) AS triangles FROM triangles"


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product triples in which every pair has been ordered together."""
    order_lines = read_table(spark, data_dir, "lineitem")
    return baskets.cooccurrence_triangles(
        order_lines, basket="l_orderkey", item="l_partkey"
    )


COPURCHASE_TRIANGLES_SQL = f"""
WITH edges AS (
    SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b USING (l_orderkey) WHERE a.l_partkey < b.l_partkey
)
SELECT (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS vertices,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM ({sql.triangles_of("edges")})) AS triangles"""


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return clustering.vertex_clustering(read_table(spark, data_dir, "graph_edges"))


VERTEX_CLUSTERING_SQL = f"""
WITH {sql.TRIANGLES}, corners AS (SELECT unnest([v1, v2, v3]) AS corner FROM triangles)
SELECT vertex, degree, count(corner) AS triangles,
    2 * count(corner) / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees LEFT JOIN corners ON corner = vertex GROUP BY vertex, degree"""


def transitivity_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitivity and mean local clustering coefficient of each graph."""
    return clustering.transitivity(
        read_table(spark, data_dir, "keyed_edges"), ["graph_id"]
    )


TRANSITIVITY_BY_GRAPH_SQL = f"""
WITH {sql.KEYED_GRAPHS},
vertices AS (
    SELECT graph_id, coalesce(triangles, 0) AS closed, degree * (degree - 1) // 2 AS paths
    FROM degrees LEFT JOIN corners USING (graph_id, vertex)
)
SELECT graph_id, (sum(closed) // 3)::BIGINT AS triangles, sum(paths)::BIGINT AS wedges,
    sum(closed) / nullif(sum(paths), 0) AS transitivity,
    avg(closed / nullif(paths, 0)) AS avg_clustering
FROM vertices GROUP BY graph_id"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vertices of each graph by triangle count."""
    records = read_table(spark, data_dir, "keyed_edges")
    return clustering.top_triangle_vertices(records, k=10, by=["graph_id"])


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {sql.KEYED_GRAPHS}
SELECT graph_id, vertex,
    row_number() OVER (PARTITION BY graph_id ORDER BY triangles DESC, vertex)::INT AS vertex_rank,
    triangles,
    3 * triangles / sum(triangles) OVER (PARTITION BY graph_id) AS triangle_share
FROM corners QUALIFY vertex_rank <= 10"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, to distinguish strong ties from bridges."""
    return clustering.edge_support(read_table(spark, data_dir, "graph_edges"))


EDGE_SUPPORT_SQL = f"""
WITH {sql.TRIANGLES},
sides AS (SELECT unnest([v1, v1, v2]) AS src, unnest([v2, v3, v3]) AS dst, v1 FROM triangles),
support AS (
    SELECT src, dst, count(v1) AS shared FROM edges LEFT JOIN sides USING (src, dst) GROUP BY ALL
)
SELECT src, dst, shared AS triangles,
    shared / nullif(a.degree + b.degree - 2 - shared, 0) AS overlap
FROM support JOIN degrees a ON a.vertex = src JOIN degrees b ON b.vertex = dst"""


def closing_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each candidate edge would close."""
    records = read_table(spark, data_dir, "graph_edges")
    pairs = read_table(spark, data_dir, "candidate_pairs")
    scored_pairs = closure.closing_triangles(
        records, pairs.select("pair_id", "src", "dst")
    )
    return scored_pairs.select("pair_id", "is_edge", "common_neighbors")


CLOSING_TRIANGLES_SQL = f"""
WITH {sql.GRAPH},
shared AS (
    SELECT pair_id, count(*) AS common
    FROM candidate_pairs
    JOIN neighbors a ON a.vertex = src
    JOIN neighbors b ON b.vertex = dst AND b.neighbor = a.neighbor
    GROUP BY pair_id
)
SELECT pair_id,
    CASE WHEN src <> dst THEN vertex IS NOT NULL END AS is_edge,
    CASE WHEN src <> dst THEN coalesce(common, 0) END AS common_neighbors
FROM candidate_pairs
LEFT JOIN shared USING (pair_id)
LEFT JOIN neighbors ON vertex = src AND neighbor = dst"""


def link_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five new links per vertex, ranked by number of common neighbours."""
    return recommendations.link_recommendations(
        read_table(spark, data_dir, "graph_edges"), k=5
    )


LINK_RECOMMENDATIONS_SQL = f"""
WITH {sql.EDGES},
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
shared AS (
    SELECT a.dst AS vertex, b.dst AS candidate, count(*) AS common_neighbors
    FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL
)
SELECT vertex, candidate,
    (row_number() OVER (PARTITION BY vertex ORDER BY common_neighbors DESC, candidate))::INT
        AS candidate_rank,
    common_neighbors
FROM shared ANTI JOIN arcs ON vertex = src AND candidate = dst
QUALIFY candidate_rank <= 5"""
