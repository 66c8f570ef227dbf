"""Queries that estimate triangle counts from random subgraphs."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.colorings import AffineColoring, RandomColoring
from tallymesh.operators import estimates
from tallymesh.queries import sql
from tallymesh.queries.inputs import COLORING_COEFFICIENTS, STANDARD_SKETCH
from tallymesh.sources.tables import read_table


def approx_triangles_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count in each of five 4-colour runs, using fixed coefficients."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    coloring = AffineColoring(4, COLORING_COEFFICIENTS)
    return estimates.approx_triangles_by_colors(edges_df, coloring, runs=5)


def _single_run_sql(run: int) -> str:
    src, dst, v1, v2, v3 = (
        sql.color(v, 4, run) for v in ("src", "dst", "v1", "v2", "v3")
    )
    return f"""
    SELECT {run} AS run,
        (SELECT count(*) FROM edges WHERE {src} = {dst}) AS kept_edges,
        (SELECT 16 * count(*) FROM triangles WHERE {v1} = {v2} AND {v2} = {v3}) AS estimate"""


COLORING_RUNS_SQL = f"""
WITH {sql.TRIANGLES}
SELECT *, (median(estimate) OVER ())::BIGINT AS median_estimate
FROM ({" UNION ALL ".join(map(_single_run_sql, range(5)))})"""


def median_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count as the median of 5 random 8-colour runs."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.median_triangle_estimate(edges_df, RandomColoring(8), runs=5)


def median_triangle_estimate_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count per graph as the median of 4 random 3-colour runs."""
    edges_df = read_table(spark, data_dir, "keyed_edges")
    return estimates.estimate_graph_sizes(
        edges_df, RandomColoring(3), runs=4, by=["graph_id"]
    )


def approx_triangles_by_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from 8 random edge partitions, with 3 runs to show the spread."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.approx_triangles_by_partitions(edges_df, parts=8, runs=3)


def adaptive_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count to a target standard error of 0.5%.

    Adds 4-colour runs five at a time, up to a maximum of 30.
    """
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.adaptive_triangle_estimate(
        edges_df, RandomColoring(4), tolerance=0.005, runs_per_step=5, max_runs=30
    )


def triangle_accuracy_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the estimate's error and spread for 1 to 16 colours, to tune the colour count."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.triangle_accuracy_by_colors(
        edges_df, color_counts=(1, 2, 4, 8, 16), runs=5
    )


def approx_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's triangle count as the mean of 5 random 4-colour runs."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.approx_vertex_triangles(edges_df, RandomColoring(4), runs=5)


def approx_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transitivity from a colouring-based triangle estimate and a degree sketch."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return estimates.approx_transitivity(
        edges_df, RandomColoring(4), 5, STANDARD_SKETCH
    )
