"""Incremental triangle counting over a stream of edges or edge changes.

Each edge is stored under both endpoints, partitioned by vertex bucket. A batch reads only its
vertices' buckets, searches only the neighbourhood of its edges, and appends only its own edges.
"""

import statistics
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit, pmod, xxhash64

from tallymesh.arguments import require_positive
from tallymesh.functions.colorings import RandomColoring
from tallymesh.operators import changes
from tallymesh.operators.changes import AFTER, BEFORE
from tallymesh.operators.estimates import ColorSample
from tallymesh.operators.graph import Graph, canonicalize_edges
from tallymesh.operators.triangles import TriangleSearch, graph_size
from tallymesh.plans.combining import create_single_row, union_by_name
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import temporary_snapshots
from tallymesh.storage.graph_table import LATEST_CHANGES, INVALID_CHANGES, current_edges
from tallymesh.storage.store import ChangeSet, Table
from tallymesh.streaming.job import StreamJob

_EDGES_BY_ENDPOINT_SCHEMA = "vertex long, src long, dst long, bucket int"


def _counts_row(spark: SparkSession, **counts: int) -> DataFrame:
    return create_single_row(
        spark, **{name: lit(count).cast("long") for name, count in counts.items()}
    )


def _to_unique_edges(edges_by_endpoint: DataFrame) -> DataFrame:
    return edges_by_endpoint.filter("vertex = src").drop("vertex", "bucket")


class _GraphJob(StreamJob):
    """Base class for jobs whose edge tables are hash-partitioned into ``buckets``.

    The bucket count defaults to the number of shuffle partitions and is fixed by the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        buckets: int | None = None,
        **settings: Any,
    ) -> None:
        super().__init__(spark, state_dir, **settings)
        num_buckets = (
            Limits.of(create_single_row(spark)).partitions
            if buckets is None
            else buckets
        )
        require_positive(buckets=num_buckets)
        self._layout = {"buckets": self.store.facts.get("buckets", num_buckets)}

    def _by_end(self, edges: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64("vertex"), lit(self._layout["buckets"])).cast("int")
        return changes.key_by_both_endpoints(edges).withColumn("bucket", bucket)

    def _stored_around(self, changed_edges: DataFrame, *tables: Table) -> DataFrame:
        buckets = self._by_end(changed_edges).select("bucket").distinct().collect()
        bucket_filter = col("bucket").isin([bucket for (bucket,) in buckets])
        stored_edges = union_by_name(*map(self.store.read_unmerged, tables)).filter(
            bucket_filter
        )
        return changes.find_affected_edges(changed_edges, stored_edges.drop("bucket"))


class TriangleCountJob(_GraphJob):
    """Incrementally maintains exact edge and triangle counts from a stream of edge changes.

    The stream is a change log as described in ``tallymesh.operators.changes``, in any order.
    """

    _START = Table("starting_edges", _EDGES_BY_ENDPOINT_SCHEMA, folders_by="bucket")
    _CHANGES = Table(
        "deciding_changes",
        f"vertex long, {LATEST_CHANGES.schema}, bucket int",
        lambda events: changes.get_latest_events(events, ["vertex", "bucket"]),
        folders_by="bucket",
    )
    _HISTORY = Table("history", "version long, edges long, triangles long")

    def start_from(self, records: DataFrame) -> Self:
        """Store the initial graph and its counts, unless the job already has committed state."""
        if not self.store.version:
            with temporary_snapshots():
                graph = Graph.of(records)
                (size,) = graph_size(TriangleSearch.of(graph)).collect()
                additions = {self._START: self._by_end(graph.edges.frame)}
                self.store.commit(self._publish(additions, size.edges, size.triangles))
        return self

    def _publish(
        self, additions: dict[Table, DataFrame], edges: int, triangles: int
    ) -> ChangeSet:
        counts = {"edges": edges, "triangles": triangles}
        history_row = _counts_row(self.spark, version=self.store.version + 1, **counts)
        return ChangeSet(
            add=additions | {self._HISTORY: history_row}, facts=counts | self._layout
        )

    def _counts(self) -> dict[str, int]:
        return {name: self.store.facts.get(name, 0) for name in ("edges", "triangles")}

    def update(self, batch: DataFrame) -> ChangeSet:
        new_events = changes.edge_events(batch)
        affected = self._stored_around(new_events, self._START, self._CHANGES)
        edges = affected.filter("change_id IS NULL")
        applied = affected.filter("change_id IS NOT NULL")
        graph = Graph(changes.compute_edge_presence(edges, new_events, applied))
        (delta,) = changes.count_graph_changes(graph).collect()
        counts = self._counts()
        invalid_changes = batch.filter(~changes.is_valid_change())
        return self._publish(
            {self._CHANGES: self._by_end(new_events), INVALID_CHANGES: invalid_changes},
            counts["edges"] + delta.edges_added - delta.edges_removed,
            counts["triangles"] + delta.triangles_created - delta.triangles_destroyed,
        )

    def counts(self) -> DataFrame:
        """Return a single ``edges, triangles`` row as of the latest batch."""
        return _counts_row(self.spark, **self._counts())

    def history(self) -> DataFrame:
        """Return ``version, edges, triangles`` for the initial graph and after each batch."""
        return self.store.read(self._HISTORY)

    def edges(self) -> DataFrame:
        """Return ``src, dst, changed_at`` for each edge as of the latest batch."""
        initial, latest_changes = (
            self.store.read(table) for table in (self._START, self._CHANGES)
        )
        return current_edges(
            _to_unique_edges(initial), _to_unique_edges(latest_changes)
        )


class TriangleEstimateJob(_GraphJob):
    """Estimates a graph's triangle count from a stream of edge records.

    The state holds the edges that are monochromatic in any of the ``runs``, and each run's
    monochromatic triangle count. The result equals ``median_triangle_estimate`` over all records.
    """

    _SAMPLE = Table("sample", _EDGES_BY_ENDPOINT_SCHEMA, folders_by="bucket")
    _HISTORY = Table("history", "version long, edge_records long, estimate long")

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        coloring: RandomColoring,
        runs: int,
        buckets: int | None = None,
    ) -> None:
        self._sample = ColorSample(coloring, runs)
        settings = {"colors": coloring.colors, "seed": coloring.seed, "runs": runs}
        super().__init__(spark, state_dir, buckets, **settings)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("src", "dst").dropna()

    def _surroundings(self, batch: DataFrame) -> Graph:
        """Return the batch's sampled edges and the affected stored edges, with ``presence``."""
        sampled_edges = self._sample.in_any_run(canonicalize_edges(batch))
        edges = sampled_edges.withColumn("presence", lit(AFTER))
        if self.store.version:
            stored_edges = self._stored_around(sampled_edges, self._SAMPLE)
            edges = union_by_name(
                edges, stored_edges.withColumn("presence", lit(BEFORE | AFTER))
            )
        return Graph(
            edges.groupBy("src", "dst").agg(bit_or("presence").alias("presence"))
        )

    def update(self, batch: DataFrame) -> ChangeSet:
        graph = self._surroundings(batch)
        is_new = col("presence") == AFTER
        search = self._sample.narrow(TriangleSearch.of(graph))
        new_triangles = changes.triangle_presence(search).filter(is_new)
        run_counts = list(
            self.store.facts.get("triangles", [0] * len(self._sample.runs))
        )
        for run, count in new_triangles.groupBy("run").count().collect():
            run_counts[run] += count
        twice_median = statistics.median_low(run_counts) + statistics.median_high(
            run_counts
        )
        counts = {
            "edge_records": self.store.facts.get("edge_records", 0) + batch.count(),
            "estimate": twice_median * self._sample.scale // 2,
        }
        history_row = _counts_row(self.spark, version=self.store.version + 1, **counts)
        return ChangeSet(
            add={
                self._SAMPLE: self._by_end(graph.edges.frame.filter(is_new)),
                self._HISTORY: history_row,
            },
            facts={**counts, **self._layout, "triangles": run_counts},
        )

    def estimate(self) -> DataFrame:
        """Return a single ``edge_records, estimate`` row as of the latest batch."""
        counts = {
            name: self.store.facts.get(name, 0) for name in ("edge_records", "estimate")
        }
        return _counts_row(self.spark, **counts)

    def history(self) -> DataFrame:
        """Return ``version, edge_records, estimate`` as published after each batch."""
        return self.store.read(self._HISTORY)

    def sampled_edges(self) -> DataFrame:
        """Return ``src, dst`` for each distinct sampled edge."""
        return _to_unique_edges(self.store.read(self._SAMPLE))
