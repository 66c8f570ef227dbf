"""Queries for k-cores, k-trusses and triangle-connected communities."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators import cohesion
from tallymesh.sources.tables import read_table


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's 5-core by pruning low-degree vertices."""
    return cohesion.k_core(read_table(spark, data_dir, "graph_edges"), k=5)


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's 5-truss, a triangle-dense subgraph."""
    return cohesion.k_truss(read_table(spark, data_dir, "graph_edges"), k=5)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number per graph: the largest k whose k-truss contains it."""
    return cohesion.truss_numbers(
        read_table(spark, data_dir, "keyed_edges"), ["graph_id"]
    )


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group edges into communities of triangles connected by shared edges."""
    return cohesion.triangle_communities(read_table(spark, data_dir, "graph_edges"))
