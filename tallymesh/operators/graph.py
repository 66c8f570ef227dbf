"""Build simple undirected graphs from raw edge records.

Edge records are rows with integer ``src`` and ``dst`` columns. Direction is ignored, edges are
deduplicated, and self-loops and rows with a null endpoint are dropped. Optional ``by`` columns
group one table into separate graphs; rows with a null grouping key are dropped.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import pair_count, integer_divide
from tallymesh.plans.combining import create_single_row, sum_by_key
from tallymesh.plans.limits import Limits
from tallymesh.plans.ranking import with_row_number
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Vertices with at most this many neighbours are cheap to search in any order.
LOW_DEGREE = 32


def canonical_endpoints(src_col: str = "src", dst_col: str = "dst") -> list[Column]:
    """Return the smaller of two vertex columns as ``src`` and the larger as ``dst``."""
    return [
        expr(f"bigint(least({src_col}, {dst_col})) AS src"),
        expr(f"bigint(greatest({src_col}, {dst_col})) AS dst"),
    ]


def is_valid_edge() -> Column:
    """Return a predicate that is true for distinct endpoints, and false or null otherwise."""
    return expr("src <> dst")


def canonicalize_edges(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the valid edges as ``*by, src, dst`` with ``src < dst``, keeping duplicates."""
    return (
        records.dropna(subset=by)
        .filter(is_valid_edge())
        .select(*by, *canonical_endpoints())
    )


def simple_edges(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated edges with their record counts as ``*by, src, dst, records``."""
    return (
        canonicalize_edges(records, by)
        .groupBy(*by, "src", "dst")
        .agg(count("*").alias("records"))
    )


def explode_endpoints(
    edges: DataFrame, by: Sequence[str] = (), name: str = "vertex"
) -> DataFrame:
    """Explode each edge into one row per endpoint."""
    return edges.select(*by, expr(f"explode(array(src, dst)) AS {name}"))


def symmetrize_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every edge in both directions as ``*by, vertex, neighbor``."""
    return edges.select(*by, expr("stack(2, src, dst, dst, src) AS (vertex, neighbor)"))


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, vertex, degree``. The edges must already form a simple graph."""
    return (
        explode_endpoints(edges, by)
        .groupBy(*by, "vertex")
        .agg(count("*").alias("degree"))
    )


def graph_keys(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per graph, including graphs with no edges; always one row without ``by``."""
    if not by:
        return create_single_row(records.sparkSession)
    return records.select(*by).dropna().distinct()


def join_vertex_attribute(
    edges: DataFrame,
    vertices: Sized,
    value_col: str,
    by: Sequence[str] = (),
    hubs: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a vertex attribute onto both endpoints of each edge, defaulting to 0.

    Adds ``src_<value_col>`` and ``dst_<value_col>`` from ``*by, vertex, <value_col>``. If ``hubs``
    is omitted, hot keys are computed from ``edges`` when a join needs them.
    """
    joined = edges
    for endpoint in ("src", "dst"):
        join_keys = [endpoint, *by]
        output_col = f"{endpoint}_{value_col}"
        hot_keys = (
            HotKeys.of(edges, join_keys)
            if hubs is None and not vertices.is_small
            else hubs
        )
        lookup = vertices.renamed(**{"vertex": endpoint, value_col: output_col})
        joined = skew_aware_join(
            joined, lookup, join_keys, "left", hot_keys, tasks=tasks
        ).fillna(0, [output_col])
    return joined


class Degrees:
    """Vertex degrees and hub vertices computed from ``edges``.

    Attributes:
        table: ``*by, vertex, degree`` for every vertex with at least one edge.
        hubs: The ``(vertex, *by)`` keys with too many edges for one task.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str] = ()) -> None:
        self.by = tuple(by)
        self.table = snapshot(
            vertex_degrees(edges, by),
            largest=expr("coalesce(max(degree), 0)"),
            total=expr("coalesce(sum(degree), 0)"),
            high=expr(f"count_if(degree > {LOW_DEGREE})"),
        )
        max_degree = self.table.stats["largest"]
        degree_sum = self.table.stats["total"]
        self.hubs = HotKeys.among(
            self.table.frame, ["vertex", *by], "degree", max_degree, degree_sum
        )

    def attach(self, edges: DataFrame) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree`` to the edges."""
        tasks = Limits.of(edges).tasks_to_hold(self.table.rows)
        return join_vertex_attribute(
            edges, self.table, "degree", self.by, self.hubs, tasks
        )

    def attach_high(self, edges: DataFrame) -> DataFrame:
        """Add degrees as in ``attach``, but report those at or below ``LOW_DEGREE`` as 0.

        Few vertices exceed that threshold, so they can often be broadcast even when the full
        degree table is too large.
        """
        high_degrees = Sized(
            self.table.frame.filter(f"degree > {LOW_DEGREE}"), self.table.stats["high"]
        )
        return join_vertex_attribute(edges, high_degrees, "degree", self.by, self.hubs)


class Graph:
    """A simple graph, materialised to scratch storage for analyses that reread its edges.

    The constructor expects deduplicated edges, ``*by, src, dst`` with ``src < dst``, and keeps
    any additional columns as edge attributes. Use ``Graph.of`` for raw records.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str] = ()) -> None:
        self.by = tuple(by)
        self.edges: Snapshot = snapshot(edges)

    @classmethod
    def of(cls, records: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Build a graph from raw edge records."""
        return cls(canonicalize_edges(records, by).distinct(), by)

    @classmethod
    def with_edge_ids(cls, records: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Build a graph as in ``of``, adding a unique ``edge_id`` ordered by ``*by, src, dst``."""
        edges = canonicalize_edges(records, by).distinct().orderBy(*by, "src", "dst")
        return cls(edges.withColumn("edge_id", monotonically_increasing_id()), by)

    @cached_property
    def degrees(self) -> Degrees:
        """The exact vertex degrees, computed on first access."""
        return Degrees(self.edges.frame, self.by)


def count_edges(records: DataFrame) -> DataFrame:
    """Return a single-row summary of an edge table's records by category.

    Columns: ``null_rows`` (rows with a null endpoint); ``edge_records`` (all other rows), broken
    down into ``self_loops``, distinct ``edges`` and ``repeated_records``; and ``vertices`` (the
    distinct endpoints of those edges).
    """
    # Collapse self-loops into one group and null rows into another to get all counts in one scan.
    classified = records.selectExpr(
        "src <> dst AS is_edge",
        "if(src <> dst, least(src, dst), NULL) AS src",
        "if(src <> dst, greatest(src, dst), NULL) AS dst",
    )
    per_vertex = sum_by_key(
        ["is_edge", "vertex"],
        classified.groupBy("is_edge", "src", "dst")
        .count()
        .selectExpr(
            "is_edge", "stack(2, src, count, 1, dst, 0L, 0) AS (vertex, records, pairs)"
        ),
    )
    return sum_by_key(
        (),
        per_vertex.selectExpr(
            "if(is_edge IS NULL, records, 0) AS null_rows",
            "if(is_edge IS NOT NULL, records, 0) AS edge_records",
            "if(NOT is_edge, records, 0) AS self_loops",
            "if(is_edge, pairs, 0) AS edges",
            "if(is_edge, records - pairs, 0) AS repeated_records",
            "if(is_edge, 1, 0) AS vertices",
        ),
    )


def degree_distribution(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the vertices of each degree and the wedges (two-edge paths) centred on them.

    Columns: ``*by, degree, vertices, wedges``.
    """
    degrees = vertex_degrees(canonicalize_edges(records, by).distinct(), by)
    return (
        degrees.groupBy(*by, "degree")
        .agg(count("*").alias("vertices"))
        .withColumn("wedges", col("vertices") * pair_count(col("degree")))
    )


def adjacency(
    records: DataFrame, block_size: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """Return ascending adjacency lists as ``*by, vertex, block_no, degree, neighbors``.

    Each list is split into consecutive blocks of ``block_size`` to bound the row size for hubs.
    """
    require_positive(block_size=block_size)
    graph = Graph.of(records, by)
    keys, hubs = ["vertex", *by], graph.degrees.hubs
    neighbors = symmetrize_edges(graph.edges.frame, by)
    block_no = integer_divide(col("position") - 1, block_size).cast("int")
    blocks = (
        with_row_number(neighbors, keys, "neighbor", "position", hubs)
        .groupBy(*keys, block_no.alias("block_no"))
        .agg(sort_array(collect_list("neighbor")).alias("neighbors"))
    )
    with_degree = skew_aware_join(blocks, graph.degrees.table, keys, hot=hubs)
    return with_degree.select(*by, "vertex", "block_no", "degree", "neighbors")
