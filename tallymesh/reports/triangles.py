"""Jobs that read edge text files and write a triangle count report.

Each job validates its arguments, parses the files once and writes ``<output>/report``. A malformed
line fails the job, unless ``on_error`` is ``"quarantine"``, which copies such lines to
``<output>/quarantine`` and continues. Reported timings exclude load time.
"""

import math
import time
from collections.abc import Callable
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymesh.arguments import require_choice, require_integer, require_positive
from tallymesh.functions.colorings import Coloring, RandomColoring
from tallymesh.functions.hashing import DEFAULT_SEED
from tallymesh.operators.estimates import (
    approx_triangles_by_partitions,
    median_triangle_estimate,
)
from tallymesh.operators.graph import Graph
from tallymesh.operators.subgraphs import (
    exact_triangles_by_colors,
    max_subgraph_sizes,
    subgraph_counts,
)
from tallymesh.operators.triangles import count_triangles
from tallymesh.plans.combining import create_single_row
from tallymesh.plans.scratch import Sized, snapshot, temporary_snapshots
from tallymesh.reports.output import require_no_report, write_report
from tallymesh.sources.text import (
    parse_edge_lines,
    read_edges,
    read_lines,
    get_valid_records,
)
from tallymesh.storage import files

APPROXIMATE = 0
EXACT = 1
METHODS = {APPROXIMATE: "approximate", EXACT: "exact"}

MAX_COLORS = 32


def _validate_arguments(
    spark: SparkSession, runs: int, path: str, output: str, on_error: str
) -> None:
    require_positive(runs=runs)
    require_choice(("fail", "quarantine"), on_error=on_error)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no edge file at {path}")
    require_no_report(spark, output)


def _load_records(spark: SparkSession, path: str, output: str, on_error: str) -> Sized:
    """Load the edge records and their exact row count, which stays valid after snapshot cleanup."""
    if on_error == "fail":
        records = snapshot(read_edges(spark, path).select("src", "dst"))
        return Sized(records.frame, records.rows)
    source_file = expr("if(malformed IS NULL, NULL, file_name)")
    lines = parse_edge_lines(read_lines(spark, path)).withColumn(
        "file_name", source_file
    )
    parsed = snapshot(lines, malformed=F.count("malformed"))
    if parsed.stats["malformed"]:
        malformed = parsed.frame.select(
            "file_name", col("malformed").alias("line")
        ).dropna()
        malformed.write.parquet(f"{output}/quarantine")
    return Sized(
        get_valid_records(parsed.frame, "drop"), parsed.rows - parsed.stats["malformed"]
    )


def _run_timed(query_fn: Callable[[], DataFrame], column: str) -> tuple[Column, Column]:
    """Run a single-row query; return its ``column`` value and elapsed milliseconds as literals."""
    start_time = time.perf_counter()
    (row,) = query_fn().collect()
    return lit(row[column]).cast("long"), lit((time.perf_counter() - start_time) * 1000)


def _header_columns(
    path: str, records: Sized, coloring: RandomColoring, runs: int
) -> dict[str, Column]:
    return {
        "input_path": lit(path),
        "edge_records": lit(records.rows).cast("long"),
        "colors": lit(coloring.colors),
        "runs": lit(runs),
        "seed": lit(coloring.seed).cast("long"),
    }


def compare_triangle_estimators(
    spark: SparkSession,
    colors: int,
    runs: int,
    path: str,
    output: str,
    on_error: str = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the median of ``runs`` colouring estimates with one random-partition estimate.

    Both use ``colors`` subgraphs. Returns one row: ``input_path, edge_records, colors, runs, seed,
    color_estimate, color_ms_per_run, partition_estimate, partition_ms``.
    """
    coloring = RandomColoring(colors, seed)
    _validate_arguments(spark, runs, path, output, on_error)
    with temporary_snapshots():
        records = _load_records(spark, path, output, on_error)
        color_estimate, color_ms = _run_timed(
            lambda: median_triangle_estimate(records.frame, coloring, runs), "estimate"
        )
        partition_estimate, partition_ms = _run_timed(
            lambda: approx_triangles_by_partitions(records.frame, colors, seed=seed),
            "estimate",
        )
    report = create_single_row(
        spark,
        **_header_columns(path, records, coloring, runs),
        color_estimate=color_estimate,
        color_ms_per_run=color_ms / runs,
        partition_estimate=partition_estimate,
        partition_ms=partition_ms,
    )
    return write_report(report, output)


def triangle_report(
    spark: SparkSession,
    colors: int,
    runs: int,
    mode: int,
    path: str,
    output: str,
    on_error: str = "fail",
    seed: int = DEFAULT_SEED,
    by_subgraph: bool = False,
) -> DataFrame:
    """Report the median of ``runs`` colouring estimates (mode 0) or the exact count (mode 1).

    Returns one row: ``input_path, edge_records, colors, runs, seed, method, triangles,
    ms_per_run``. The exact count is deterministic, so it runs once regardless of ``runs``. It
    processes the whole graph at once or, if ``by_subgraph`` is set, each colour-triple subgraph
    independently, with ``colors`` controlling the subgraph size.
    """
    coloring = RandomColoring(colors, seed)
    require_integer(mode=mode)
    require_choice(METHODS, mode=mode)
    _validate_arguments(spark, runs, path, output, on_error)
    with temporary_snapshots():
        records = _load_records(spark, path, output, on_error)
        if mode == EXACT and by_subgraph:
            triangles, ms_per_run = _run_timed(
                lambda: exact_triangles_by_colors(records.frame, coloring, True),
                "triangles",
            )
        elif mode == EXACT:
            triangles, ms_per_run = _run_timed(
                lambda: count_triangles(records.frame), "triangles"
            )
        else:
            triangles, total_ms = _run_timed(
                lambda: median_triangle_estimate(records.frame, coloring, runs),
                "estimate",
            )
            ms_per_run = total_ms / runs
    report = create_single_row(
        spark,
        **_header_columns(path, records, coloring, runs),
        method=lit(METHODS[mode]),
        triangles=triangles,
        ms_per_run=ms_per_run,
    )
    return write_report(report, output)


def subgraph_budget_report(
    spark: SparkSession,
    path: str,
    output: str,
    budget: int | Fraction | None = None,
    colors: int | None = None,
    on_error: str = "fail",
    seed: int = DEFAULT_SEED,
    coloring: Coloring | None = None,
) -> DataFrame:
    """Report exact triangle counts, computed independently for each colour-triple subgraph.

    Returns one row per non-empty subgraph: ``c1, c2, c3, edges, triangles``, followed by ``colors,
    fits, total_triangles, input_path, ms``, which are the same in all rows.

    Args:
        budget: Maximum edges per subgraph, as a count or a ``Fraction`` of all edges (rounded up).
            The smallest number of colours that meets the budget is used. If none up to
            ``MAX_COLORS`` does, ``MAX_COLORS`` is used and ``fits`` is false.
        colors: Fixed number of colours. Mutually exclusive with ``budget``.
        coloring: Base colouring, whose number of colours is overridden. Defaults to a random one.
    """
    if (budget is None) == (colors is None):
        raise ValueError("give either a budget or a number of colors")
    if colors is None:
        require_positive(
            budget=budget.numerator if isinstance(budget, Fraction) else budget
        )
    max_coloring = replace(
        coloring or RandomColoring(1, seed), colors=MAX_COLORS if budget else colors
    )
    _validate_arguments(spark, 1, path, output, on_error)
    with temporary_snapshots():
        records = _load_records(spark, path, output, on_error).frame
        start_time = time.perf_counter()
        edges, valid_color_counts = Graph.of(records).edges, [max_coloring.colors]
        if budget:
            max_edges = (
                math.ceil(budget * edges.rows)
                if isinstance(budget, Fraction)
                else budget
            )
            max_sizes = max_subgraph_sizes(edges.frame, max_coloring)
            valid_color_counts = [
                count for count, size in max_sizes.items() if size <= max_edges
            ]
        best_coloring = replace(
            max_coloring, colors=min(valid_color_counts, default=max_coloring.colors)
        )
        counts = snapshot(
            subgraph_counts(edges.frame, best_coloring), total=F.sum("triangles")
        )
        summary = {
            "colors": lit(best_coloring.colors),
            "fits": lit(bool(valid_color_counts)),
            "total_triangles": lit(counts.stats["total"]).cast("long"),
            "input_path": lit(path),
            "ms": lit((time.perf_counter() - start_time) * 1000),
        }
        return write_report(counts.frame.withColumns(summary), output)
