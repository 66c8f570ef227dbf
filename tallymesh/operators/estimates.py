"""Approximate triangle counting by sampling random subgraphs.

With ``C`` colours or edge partitions, a triangle is monochromatic, or falls in a single partition,
with probability ``1 / C**2``. Scaling the sampled count by ``C**2`` therefore gives an unbiased
estimate. See Pagh and Tsourakakis, "Colorful Triangle Counting and a MapReduce Implementation",
2012. All runs of an estimate share one query plan.
"""

import math
import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import (
    integer_median_agg,
    long_array,
    relative_error,
)
from tallymesh.functions.colorings import Coloring, RandomColoring
from tallymesh.functions.hashing import DEFAULT_SEED
from tallymesh.functions.sketch_hashing import Hashing
from tallymesh.operators.graph import Graph, graph_keys
from tallymesh.operators.moments import estimate_sum_squares
from tallymesh.operators.sketches import count_sketch
from tallymesh.operators.subgraphs import edge_partition_id
from tallymesh.operators.triangles import TRIANGLE_VERTICES, TriangleSearch
from tallymesh.plans.combining import create_single_row, merge_by_key, sum_by_key
from tallymesh.plans.scratch import temporary_snapshots


def _explode_runs(runs: range) -> Column:
    return explode(sequence(lit(runs[0]), lit(runs[-1]))).alias("run")


class ColorSample:
    """Samples the edges whose endpoints share a colour in each of ``runs`` consecutive runs."""

    def __init__(
        self, coloring: Coloring, runs: int, by: Sequence[str] = (), first_run: int = 0
    ) -> None:
        require_positive(runs=runs)
        self.runs = range(first_run, first_run + runs)
        coloring.require_run(self.runs[-1])
        self.coloring = coloring
        self.by = tuple(by)
        self.scale = coloring.colors**2

    def _is_kept(self, run: Column) -> Column:
        src_color, dst_color = (
            self.coloring.color(F.col(col), run, self.by) for col in ("src", "dst")
        )
        return src_color == dst_color

    def in_any_run(self, records: DataFrame) -> DataFrame:
        """Return the records sampled in at least one run."""
        sampled_flags = array(*(self._is_kept(lit(run)) for run in self.runs))
        return records.filter(array_contains(sampled_flags, True))

    def _per_run(self, edges: DataFrame) -> DataFrame:
        return edges.select("*", _explode_runs(self.runs)).filter(
            self._is_kept(F.col("run"))
        )

    def narrow(self, search: TriangleSearch) -> TriangleSearch:
        """Restrict a triangle search to the edges sampled in each ``run``."""
        return search.within(self._per_run, "run")

    def estimates(self, search: TriangleSearch, keys: DataFrame) -> DataFrame:
        """Return ``*by, run, kept_edges, estimate`` for every run of every graph in ``keys``.

        Any additional columns in ``keys`` must be counts and are passed through.
        """
        counts = (
            self.narrow(search)
            .partial_counts()
            .withColumnRenamed("edges", "kept_edges")
        )
        totals = sum_by_key(
            [*self.by, "run"], keys.select("*", _explode_runs(self.runs)), counts
        )
        return totals.withColumn("estimate", F.col("triangles") * self.scale).drop(
            "triangles"
        )

    def estimates_of(self, records: DataFrame) -> DataFrame:
        """Compute ``estimates`` from raw edge records, shuffling only the sampled records."""
        # With many runs, nearly every edge is sampled at least once and prefiltering is overhead.
        should_prefilter = len(self.runs) < self.coloring.colors
        sampled = self.in_any_run(records) if should_prefilter else records
        search = TriangleSearch.of_records(sampled, self.by)
        return self.estimates(search, graph_keys(records, self.by))


def median_of_runs(estimates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the median estimate across runs as ``*by, estimate``.

    For an even number of runs, this is the truncated mean of the two middle values.
    """
    return estimates.groupBy(*by).agg(
        integer_median_agg(F.col("estimate")).alias("estimate")
    )


def approx_triangles_by_colors(
    records: DataFrame, coloring: Coloring, runs: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the triangle count by colour sampling, with one row per run.

    Columns: ``*by, run, kept_edges, estimate, median_estimate``.
    """
    return (
        ColorSample(coloring, runs, by)
        .estimates_of(records)
        .groupBy(*by)
        .agg(
            collect_list(struct("run", "kept_edges", "estimate")).alias("runs"),
            integer_median_agg(F.col("estimate")).alias("median_estimate"),
        )
        .select(*by, inline("runs"), "median_estimate")
    )


def median_triangle_estimate(
    records: DataFrame, coloring: Coloring, runs: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the median of ``runs`` colour-sampling estimates as ``*by, estimate``."""
    return median_of_runs(ColorSample(coloring, runs, by).estimates_of(records), by)


def estimate_graph_sizes(
    records: DataFrame, coloring: Coloring, runs: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact edge count and median triangle estimate as ``*by, edges, estimate``."""
    sample = ColorSample(coloring, runs, by)
    graph = Graph.of(records, by)
    edges = graph.edges.frame.select(*by, lit(1).alias("edges"))
    edge_counts = sum_by_key(by, graph_keys(records, by), edges)
    return median_of_runs(
        sample.estimates(TriangleSearch.of(graph), edge_counts), [*by, "edges"]
    )


def approx_triangles_by_partitions(
    records: DataFrame,
    parts: int,
    runs: int = 1,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the triangle count from the triangles within each random edge partition.

    Columns: ``*by, run, edges, estimate``.
    """
    require_positive(parts=parts, runs=runs)

    def assign_partitions(edges: DataFrame) -> DataFrame:
        partition_id = edge_partition_id(parts, seed, F.col("run"), by)
        return edges.select("*", _explode_runs(range(runs))).withColumn(
            "part", partition_id
        )

    counts = (
        TriangleSearch.of_records(records, by)
        .within(assign_partitions, "run", "part")
        .partial_counts()
    )
    return sum_by_key(
        [*by, "run"],
        graph_keys(records, by).select("*", _explode_runs(range(runs))),
        counts.select(
            *by, "run", "edges", (F.col("triangles") * parts**2).alias("estimate")
        ),
    )


def adaptive_triangle_estimate(
    records: DataFrame,
    coloring: Coloring,
    tolerance: float = 0.005,
    runs_per_step: int = 5,
    max_runs: int = 30,
) -> DataFrame:
    """Add colour-sampling runs until the standard error is at most ``tolerance`` times the mean.

    Stops after ``max_runs`` runs even without convergence. Returns one row:
    ``edges, runs, run_estimates, estimate, std_error, converged``.
    """
    require_positive(runs_per_step=runs_per_step, max_runs=max_runs)
    if min(runs_per_step, max_runs) < 2:
        raise ValueError("a standard error needs at least 2 runs")
    if tolerance < 0:
        raise ValueError(f"tolerance must not be negative, got {tolerance}")
    run_estimates: list[int] = []
    converged = False
    with temporary_snapshots():
        graph = Graph.of(records)
        search = TriangleSearch.of(graph)
        edge_count = graph.edges.rows
        while not converged and len(run_estimates) < max_runs:
            runs = min(runs_per_step, max_runs - len(run_estimates))
            sample = ColorSample(coloring, runs, first_run=len(run_estimates))
            step_estimates = sample.estimates(search, graph_keys(records, ()))
            run_estimates += [row.estimate for row in sorted(step_estimates.collect())]
            mean = statistics.fmean(run_estimates)
            std_error = statistics.stdev(run_estimates) / math.sqrt(len(run_estimates))
            converged = std_error <= tolerance * mean
    return create_single_row(
        records.sparkSession,
        edges=lit(edge_count).cast("long"),
        runs=lit(len(run_estimates)),
        run_estimates=long_array(run_estimates),
        estimate=lit(mean),
        std_error=lit(std_error),
        converged=lit(converged),
    )


def triangle_accuracy_by_colors(
    records: DataFrame, color_counts: Sequence[int], runs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare colour-sampling estimates with the exact count, one row per number of colours.

    Columns: ``colors, triangles, min_estimate, median_estimate, max_estimate, rel_error``. The
    exact count already enumerates every triangle, so all runs reuse that search. Each run's
    estimate equals that of the corresponding run of ``approx_triangles_by_colors``.
    """
    require_positive(runs=runs)
    if not color_counts:
        raise ValueError("color_counts must not be empty")
    colorings = {
        f"with_{colors}": RandomColoring(colors, seed) for colors in color_counts
    }

    def triangle_weight(coloring: RandomColoring) -> Column:
        low, mid, high = (
            coloring.color(F.col(vertex), F.col("run")) for vertex in TRIANGLE_VERTICES
        )
        return when((low == mid) & (mid == high), coloring.colors**2)

    triangles = (
        TriangleSearch.of_records(records)
        .corners()
        .select("*", _explode_runs(range(runs)))
    )
    weights = [
        triangle_weight(coloring).alias(name) for name, coloring in colorings.items()
    ]
    run_totals = sum_by_key(
        ["run"],
        graph_keys(records, ()).select(_explode_runs(range(runs))),
        triangles.select("run", lit(1).alias("triangles"), *weights),
    )
    estimate_structs = [
        struct(lit(coloring.colors).alias("colors"), F.col(name).alias("estimate"))
        for name, coloring in colorings.items()
    ]
    return (
        run_totals.select("triangles", inline(array(*estimate_structs)))
        .groupBy("colors", "triangles")
        .agg(
            F.min("estimate").alias("min_estimate"),
            integer_median_agg(F.col("estimate")).alias("median_estimate"),
            F.max("estimate").alias("max_estimate"),
        )
        .withColumn(
            "rel_error", relative_error(F.col("median_estimate"), F.col("triangles"))
        )
    )


def approx_vertex_triangles(
    records: DataFrame, coloring: Coloring, runs: int, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each vertex's triangle count as the mean over colour-sampling runs.

    Columns: ``*by, vertex, degree, est_triangles``.
    """
    sample = ColorSample(coloring, runs, by)
    graph = Graph.of(records, by)
    counts = sample.narrow(TriangleSearch.of(graph)).vertex_shares().drop("run")
    totals = sum_by_key([*by, "vertex"], graph.degrees.table.frame, counts)
    mean = F.col("triangles") * sample.scale / runs
    return totals.select(*by, "vertex", "degree", mean.alias("est_triangles"))


def approx_transitivity(
    records: DataFrame, coloring: Coloring, runs: int, hashing: Hashing
) -> DataFrame:
    """Estimate the graph's transitivity (global clustering coefficient).

    Returns one row: ``edges, est_triangles, est_degree_squares, est_transitivity``. Degrees are
    the frequencies of edge endpoints, so a Count Sketch of the endpoints estimates the sum of
    squared degrees, and hence the number of wedges (two-edge paths).
    """
    sample = ColorSample(coloring, runs)
    graph = Graph.of(records)
    triangles = median_of_runs(
        sample.estimates(TriangleSearch.of(graph), graph_keys(records, ()))
    )
    degrees = graph.degrees.table.renamed(vertex="item").frame
    sum_squares = estimate_sum_squares(count_sketch(degrees, hashing, weight="degree"))
    twice_wedges = F.col("est_degree_squares") - 2 * F.col("edges")
    transitivity = when(twice_wedges > 0, 6.0 * F.col("est_triangles") / twice_wedges)
    return (
        merge_by_key((), triangles, sum_squares)
        .select(
            lit(graph.edges.rows).cast("long").alias("edges"),
            F.col("estimate").alias("est_triangles"),
            F.col("est_sum_squares").alias("est_degree_squares"),
        )
        .withColumn("est_transitivity", transitivity)
    )
