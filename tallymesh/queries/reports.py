"""End-to-end report queries over the archived edge files and the archived text stream."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.colorings import AffineColoring
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.edges import EDGE_RECORDS_SQL
from tallymesh.queries.inputs import (
    COLORING_COEFFICIENTS,
    ITEM_RANGE,
    STANDARD_SKETCH,
    restore_edge_files,
    restore_item_files,
)
from tallymesh.reports import sketch, triangles
from tallymesh.sources.tables import table_path

_COUNTS = ("total_items", "range_items", "distinct_items", "domain_size")
_MEASURES = (*_COUNTS, "f2", "f2_estimate", "avg_rel_error")


def compare_triangle_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median of five 4-colour estimates with one from 4 random edge partitions."""
    report = triangles.compare_triangle_estimators(
        spark,
        colors=4,
        runs=5,
        path=restore_edge_files(spark, data_dir),
        output=new_output_path(spark, "estimator-comparison"),
        on_error="quarantine",
    )
    return report.select(
        "edge_records", "colors", "runs", "color_estimate", "partition_estimate"
    )


def _triangle_report(
    spark: SparkSession, data_dir: str, colors: int, runs: int, mode: int
) -> DataFrame:
    path = restore_edge_files(spark, data_dir)
    output = new_output_path(spark, "triangle-report")
    report = triangles.triangle_report(
        spark, colors, runs, mode, path, output, "quarantine"
    )
    return report.select("edge_records", "colors", "runs", "method", "triangles")


def triangle_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median of five 8-colour triangle estimates for the edge files."""
    return _triangle_report(
        spark, data_dir, colors=8, runs=5, mode=triangles.APPROXIMATE
    )


def triangle_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact triangle count of the edge files."""
    return _triangle_report(spark, data_dir, colors=4, runs=1, mode=triangles.EXACT)


EXACT_TRIANGLE_REPORT_SQL = f"""
WITH records AS ({EDGE_RECORDS_SQL}),
edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM records WHERE src <> dst
)
SELECT (SELECT count(*) FROM records) AS edge_records, 4 AS colors, 1 AS runs, 'exact' AS method,
    (SELECT count(*) FROM ({sql.triangles_of("edges")})) AS triangles"""


def subgraph_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the edge files with a per-subgraph budget of 10% of the edges."""
    report = triangles.subgraph_budget_report(
        spark,
        restore_edge_files(spark, data_dir),
        new_output_path(spark, "subgraph-report"),
        budget=Fraction(1, 10),
        on_error="quarantine",
        coloring=AffineColoring(1, COLORING_COEFFICIENTS[:1]),
    )
    return report.drop("input_path", "ms")


def _sketch_report(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    return sketch.stream_sketch_report(
        spark,
        STANDARD_SKETCH.depth,
        STANDARD_SKETCH.width,
        *ITEM_RANGE,
        k=20,
        source=source,
        output=new_output_path(spark, "sketch-report"),
        on_error="quarantine",
        source_format=source_format,
    )


def stream_sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text stream up to ten million items; report counts, F2 and the top-20 error."""
    return _sketch_report(spark, table_path(data_dir, "item_lines"), "archive").select(
        *_MEASURES
    )


def stream_top_k_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text stream up to ten million items; list the top 20 with their estimates."""
    report = _sketch_report(spark, table_path(data_dir, "item_lines"), "archive")
    return report.selectExpr("inline(top_items)").select(
        "item", "item_rank", "freq", "est_freq"
    )


def text_files_sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sketch report with one batch per text file; list the top 20 least frequent first."""
    report = _sketch_report(spark, restore_item_files(spark, data_dir), "text")
    aliases = {"item": "top_items", "freq": "top_freqs", "est_freq": "top_estimates"}
    reversed_exprs = (
        f"reverse(top_items.{field}) AS {name}" for field, name in aliases.items()
    )
    return report.selectExpr(*_MEASURES, *reversed_exprs)
