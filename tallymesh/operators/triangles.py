"""Exact triangle enumeration, the join underlying every graph analysis in this package.

Vertices are ranked by ``(degree, id)``, with all low degrees treated as equal, and each edge is
oriented toward its higher-ranked endpoint. This bounds out-degree by ``LOW_DEGREE`` or
``sqrt(2 * edges)`` regardless of hub size, so each adjacency list fits in one array. A triangle is
found exactly once, by intersecting the adjacency lists of its two lowest-ranked vertices; two-edge
paths (wedges) are never expanded into rows.
See Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tallymesh.functions import parcels
from tallymesh.operators.graph import Degrees, Graph, graph_keys, canonicalize_edges
from tallymesh.plans.combining import union_by_name, sum_by_key
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import skew_aware_join

TRIANGLE_VERTICES = ("low", "mid", "high")
TRIANGLE_EDGES = ("low_mid", "low_high", "mid_high")

# Number of array elements that use about as much memory as one narrow row in a broadcast.
_TARGETS_PER_ROW = 6

# Number of paths in a compressed block that use about as much memory as one narrow row.
_PACKED_PATHS_PER_ROW = 32

# Up to this many paths, a plain join is cheaper than compressing blocks or adding tasks.
_FEW_PATHS = 1_000_000


def _deduplicate_hub_edges(edges: DataFrame, degrees: Degrees) -> DataFrame:
    """Deduplicate edges between hubs. Other edges have too few duplicates to cause skew."""
    if not degrees.hubs:
        return edges
    flagged = edges
    for endpoint in ("src", "dst"):
        flagged = degrees.hubs.mark(
            flagged, [endpoint, *degrees.by], f"{endpoint}_is_hub"
        )
    between_hubs = expr("src_is_hub AND dst_is_hub")
    deduplicated = union_by_name(
        flagged.filter(~between_hubs), flagged.filter(between_hubs).distinct()
    )
    return deduplicated.select(*edges.columns)


def _with_size_estimate(adjacency: Snapshot) -> Sized:
    """Attach a size estimate to the adjacency lists, measured in equivalent narrow rows."""
    estimated_rows = adjacency.rows + adjacency.stats["edges"] // _TARGETS_PER_ROW
    if "labels" in adjacency.frame.columns:
        estimated_rows += adjacency.stats["edges"]
    return Sized(adjacency.frame, estimated_rows)


def _count_in_compressed_blocks(adjacency: Snapshot) -> DataFrame:
    """Return partial ``triangles`` counts, shuffling adjacency slices compressed per vertex block."""
    limits = Limits.of(adjacency.frame)
    rows_per_task = limits.task_rows
    count_closed_paths = parcels.count_closed_paths
    estimated_rows = max(
        adjacency.stats["edges"], adjacency.stats["paths"] // _PACKED_PATHS_PER_ROW
    )
    num_blocks = limits.tasks_to_hold(estimated_rows)

    def get_block_id(vertex: Column) -> Column:
        return pmod(xxhash64(vertex), lit(num_blocks)).cast("int")

    with_block_ids = adjacency.frame.select(
        "targets", transform("targets", get_block_id).alias("blocks")
    )
    path_blocks = with_block_ids.mapInArrow(
        partial(parcels.pack_paths, rows=8 * rows_per_task), parcels.SCHEMA
    )
    edge_blocks = adjacency.frame.toDF("low", "targets").withColumn(
        "block", get_block_id(col("low"))
    )
    path_blocks, edge_blocks = (
        df.repartition(num_blocks, "block").groupBy("block")
        for df in (path_blocks, edge_blocks)
    )
    return path_blocks.cogroup(edge_blocks).applyInArrow(
        lambda paths, edges: count_closed_paths(paths, edges, rows_per_task),
        "triangles long",
    )


@dataclass(frozen=True)
class TriangleSearch:
    """Triangle search over a graph or its subgraphs, with several output formats.

    Attributes:
        edges: ``*by, src, dst`` with ``src < dst``, plus any labels. Duplicate rows count once.
        degrees: The degrees used to rank vertices.
        parts: The columns that identify a subgraph within a graph.
    """

    edges: DataFrame
    degrees: Degrees
    parts: tuple[str, ...] = ()

    @classmethod
    def of(cls, graph: Graph) -> "TriangleSearch":
        """Create a search over a materialized graph."""
        return cls(graph.edges.frame, graph.degrees)

    @classmethod
    def of_records(cls, records: DataFrame, by: Sequence[str] = ()) -> "TriangleSearch":
        """Create a search over raw edge records, without materializing a simple graph first.

        Vertices are ranked by record count, and edges are deduplicated while building the adjacency
        lists. This saves a shuffle and a write of all edges, but scans ``records`` more than once.
        """
        edges = canonicalize_edges(records, by)
        degrees = Degrees(edges, by)
        return cls(_deduplicate_hub_edges(edges, degrees), degrees)

    @property
    def keys(self) -> tuple[str, ...]:
        """The graph and subgraph key columns, which come first in every result."""
        return (*self.degrees.by, *self.parts)

    def within(
        self, partition_fn: Callable[[DataFrame], DataFrame], *parts: str
    ) -> "TriangleSearch":
        """Return a search over the subgraphs produced by ``partition_fn``.

        ``partition_fn`` filters or replicates edges and adds the ``parts`` columns. Subgraphs reuse
        the vertex ranking of the whole graph, so degrees are computed only once.
        """
        return replace(
            self, edges=partition_fn(self.edges), parts=(*self.parts, *parts)
        )

    def _select(self, rows: DataFrame, *expressions: str) -> DataFrame:
        return rows.select(*self.keys, *map(expr, expressions))

    def _targets(self, label_col: str | None = None) -> Snapshot:
        """Build oriented adjacency lists, sorted by rank, as ``*keys, low, targets[, labels]``."""
        arc_fields = [
            "greatest(src_degree, dst_degree) AS degree",
            "if(src_degree <= dst_degree, dst, src) AS target",
        ]
        array_exprs = ["arcs.target AS targets"]
        if label_col:
            arc_fields.append(f"{label_col} AS label")
            array_exprs.append("arcs.label AS labels")
        arcs = self._select(
            self.degrees.attach_high(self.edges),
            "if(src_degree <= dst_degree, src, dst) AS low",
            f"struct({', '.join(arc_fields)}) AS arc",
        )
        # Map-side aggregation would save little, and the downstream work is large relative to the
        # shuffle size, so set the partition count explicitly to prevent AQE coalescing.
        num_partitions = Limits.of(arcs).tasks_for(self.degrees.table.stats["total"])
        adjacency = (
            arcs.repartition(num_partitions, "low", *self.keys)
            .groupBy("low", *self.keys)
            .agg(expr("sort_array(collect_set(arc)) AS arcs"))
        )
        edge_count = expr("coalesce(sum(size(targets)), 0)")
        path_count = expr(
            "coalesce(sum(bigint(size(targets)) * (size(targets) - 1) DIV 2), 0)"
        )
        return snapshot(
            self._select(adjacency, "low", *array_exprs),
            edges=edge_count,
            paths=path_count,
        )

    def _meetings(self, adjacency: Snapshot) -> DataFrame:
        """Return edges ``low, mid`` with ``highs``, the common out-neighbours of both endpoints."""
        # Only targets ranked above ``mid`` can be shared, so slicing halves the data to join.
        probe_exprs = ["slice(targets, index + 2, size(targets)) AS low_targets"]
        if "labels" in adjacency.frame.columns:
            probe_exprs.append("slice(labels, index + 2, size(labels)) AS low_labels")
            probe_exprs.append("labels[index] AS low_mid")
        arcs = adjacency.frame.selectExpr("*", "posexplode(targets) AS (index, mid)")
        probes = self._select(
            arcs.filter("index + 1 < size(targets)"), "low", "mid", *probe_exprs
        )
        mid_adjacency = _with_size_estimate(adjacency).renamed(low="mid")
        join_keys = ["mid", *self.degrees.by]
        # Any path may close a triangle, and callers aggregate triangles in the task that finds them.
        estimated_rows = max(
            mid_adjacency.rows, adjacency.stats["paths"] // _TARGETS_PER_ROW
        )
        num_partitions = (
            Limits.of(arcs).tasks_to_hold(estimated_rows)
            if adjacency.stats["paths"] > _FEW_PATHS
            else None
        )
        joined = skew_aware_join(
            probes,
            mid_adjacency,
            join_keys,
            hot=self.degrees.hubs,
            also_on=self.parts,
            tasks=num_partitions,
        )
        return joined.selectExpr("*", "array_intersect(targets, low_targets) AS highs")

    def _triangles(self, label_col: str | None = None) -> DataFrame:
        # With a plain explode, Spark would evaluate the intersection twice to prefilter empty arrays.
        exploded = self._meetings(self._targets(label_col)).selectExpr(
            "*", "explode_outer(highs) AS high"
        )
        return exploded.filter("high IS NOT NULL")

    def partial_counts(self) -> DataFrame:
        """Return partial counts ``*keys, edges, triangles``, to be summed per key."""
        adjacency = self._targets()
        if (
            self.keys
            or _with_size_estimate(adjacency).is_small
            or adjacency.stats["paths"] <= _FEW_PATHS
        ):
            triangle_counts = self._select(
                self._meetings(adjacency), "bigint(size(highs)) AS triangles"
            )
        else:
            triangle_counts = _count_in_compressed_blocks(adjacency)
        return union_by_name(
            self._select(adjacency.frame, "size(targets) AS edges"), triangle_counts
        )

    def corners(self) -> DataFrame:
        """Return one ``*keys, low, mid, high`` row per triangle, with vertices in rank order."""
        return self._select(self._triangles(), *TRIANGLE_VERTICES)

    def vertex_shares(self) -> DataFrame:
        """Return partial counts ``*keys, vertex, triangles``, to be summed per key and vertex."""
        vertex_expr = "explode(array(low, mid, high)) AS vertex"
        return self._select(self.corners(), vertex_expr, "1 AS triangles")

    def sides(self, label_col: str) -> DataFrame:
        """Return each triangle's edge labels as ``*keys, low_mid, low_high, mid_high``.

        ``label_col`` is stored in the adjacency lists, which avoids three joins back to the edges.
        """
        return self._select(
            self._triangles(label_col),
            "low_mid",
            "low_labels[array_position(low_targets, high) - 1] AS low_high",
            "labels[array_position(targets, high) - 1] AS mid_high",
        )


def graph_size(search: TriangleSearch, *extra_frames: DataFrame) -> DataFrame:
    """Return ``*by, vertices, edges, triangles`` for each whole graph.

    Any keys or counts in ``extra_frames`` are included in the result.
    """
    by = search.degrees.by
    vertices = search.degrees.table.frame.select(*by, lit(1).alias("vertices"))
    return sum_by_key(by, vertices, search.partial_counts(), *extra_frames)


def count_triangles(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``*by, vertices, edges, triangles`` counts per graph, or 0 if it has no edges."""
    return graph_size(TriangleSearch.of_records(records, by), graph_keys(records, by))


def list_triangles(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``*by, v1, v2, v3`` row per triangle, with ``v1 < v2 < v3``."""
    triangles = TriangleSearch.of_records(records, by).corners()
    return triangles.select(
        *by, *sorted_triple([col(name) for name in TRIANGLE_VERTICES], "v")
    )


def sorted_triple(values: Sequence[Column], prefix: str) -> list[Column]:
    """Sort three values in ascending order, aliased ``<prefix>1`` to ``<prefix>3``."""
    first, second, third = values
    median = greatest(least(first, second), least(greatest(first, second), third))
    sorted_values = (least(*values), median, greatest(*values))
    return [
        value.alias(f"{prefix}{i}") for i, value in enumerate(sorted_values, start=1)
    ]
