"""A persistent graph maintained from an edge changelog.

The initial edges are written once. A separate table holds the latest change per edge, including
deletes, so the cost of a load scales with the number of changes rather than the graph size.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators.changes import edge_events, is_valid_change, get_latest_events
from tallymesh.operators.graph import canonicalize_edges
from tallymesh.plans.combining import union_by_name
from tallymesh.sources.tables import SCHEMAS
from tallymesh.storage.store import IncrementalStore, Table

INITIAL_EDGES = Table("starting_edges", "src long, dst long")
LATEST_CHANGES = Table(
    "deciding_changes",
    "src long, dst long, changed_at timestamp, change_id long, is_added boolean",
    get_latest_events,
)
INVALID_CHANGES = Table(
    "unusable_changes", SCHEMAS["edge_changes"], lambda df: df.distinct()
)


def current_edges(initial_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return current edges as ``src, dst, changed_at``; ``changed_at`` is null if unchanged."""
    unchanged_df = initial_df.join(changes_df, ["src", "dst"], "anti")
    return union_by_name(
        unchanged_df, changes_df.filter("is_added").select("src", "dst", "changed_at")
    )


class GraphTable:
    """A graph stored under ``path``. Loads may arrive out of order, overlap or be replayed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = IncrementalStore(spark, path, {"content": "graph"})

    def start_from(self, raw_edges_df: DataFrame) -> bool:
        """Store the initial graph, unless one is already stored."""
        edges_df = canonicalize_edges(raw_edges_df).distinct()
        return self.store.apply("starting graph", {INITIAL_EDGES: edges_df})

    def merge(self, load_id: str, changes_df: DataFrame) -> bool:
        """Merge changes and quarantine invalid rows, skipping already applied loads."""
        events_df = edge_events(changes_df)
        invalid_df = changes_df.filter(~is_valid_change())
        return self.store.apply(
            load_id, {LATEST_CHANGES: events_df, INVALID_CHANGES: invalid_df}
        )

    def edges(self) -> DataFrame:
        """Return the edges as ``src, dst, changed_at`` after all applied loads."""
        return current_edges(
            self.store.read(INITIAL_EDGES), self.store.read(LATEST_CHANGES)
        )

    def quarantine(self) -> DataFrame:
        """Return distinct invalid changes: self-loops and rows with a null endpoint or flag."""
        return self.store.read(INVALID_CHANGES)
