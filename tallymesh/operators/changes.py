"""Apply a change log of edge additions and removals to a graph.

A log has the columns ``change_id, src, dst, is_added, changed_at``. An edge's latest change by
``(changed_at, change_id)`` determines whether it exists, so out-of-order and duplicate events do
not affect the result. Edges with no events are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    explode,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from tallymesh.functions.calendar import utc_date
from tallymesh.operators.graph import (
    LOW_DEGREE,
    Graph,
    symmetrize_edges,
    explode_endpoints,
    is_valid_edge,
    canonical_endpoints,
    canonicalize_edges,
)
from tallymesh.operators.triangles import TRIANGLE_EDGES, TriangleSearch
from tallymesh.plans.combining import merge_by_key, union_by_name, sum_by_key
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Sized, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Flags in the ``presence`` bitmask: whether an edge exists before and after a change.
# A triangle's presence is the bitwise AND of its three edges' masks.
BEFORE = 1
AFTER = 2

# Sentinel day for the edges of the initial graph, earlier than any real date.
_START_DAY = -(2**30)

# Columns holding the 64-bit words of a vertex Bloom filter. Each vertex sets one bit per word.
_BLOOM_FILTER_WORDS = ("word_0", "word_1", "word_2")


def is_valid_change() -> Column:
    """Check that a log row has distinct endpoints and a non-null ``is_added``. Never null."""
    return coalesce(is_valid_edge() & col("is_added").isNotNull(), lit(False))


def edge_events(change_log: DataFrame) -> DataFrame:
    """Return valid changes as ``src, dst, changed_at, change_id, is_added``, with ``src < dst``."""
    valid_changes = change_log.filter(is_valid_change())
    return valid_changes.select(
        *canonical_endpoints(), "changed_at", "change_id", "is_added"
    )


def latest_event_agg(condition: Column | None = None) -> Column:
    """Aggregate a group to its latest event, as a ``changed_at, change_id, is_added`` struct."""
    event = struct("changed_at", "change_id", "is_added")
    return F.max(event if condition is None else when(condition, event))


def get_latest_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest event for each edge.

    Removals are kept as tombstones so that they supersede older, late-arriving additions.
    """
    latest = events.groupBy("src", "dst", *by).agg(latest_event_agg().alias("last"))
    return latest.select("src", "dst", *by, "last.*")


def compute_edge_presence(
    edges: DataFrame, new_events: DataFrame, applied_events: DataFrame | None = None
) -> DataFrame:
    """Return ``src, dst, presence`` for the edges that exist before or after ``new_events``.

    The prior graph is ``edges``, with ``src < dst``, updated by any ``applied_events``.
    """
    events = new_events.withColumn("is_applied", lit(False))
    if applied_events is not None:
        events = union_by_name(
            events, applied_events.withColumn("is_applied", lit(True))
        )
    event_states = events.groupBy("src", "dst").agg(
        latest_event_agg(col("is_applied"))["is_added"].alias("before"),
        latest_event_agg()["is_added"].alias("after"),
    )
    states = merge_by_key(
        ["src", "dst"], event_states, edges.selectExpr("src", "dst", "true AS start")
    )
    bitmask = f"if(coalesce(before, start), {BEFORE}, 0) | if(coalesce(after, start), {AFTER}, 0)"
    return states.selectExpr("src", "dst", f"{bitmask} AS presence").filter(
        "presence <> 0"
    )


def key_by_both_endpoints(edges: DataFrame) -> DataFrame:
    """Emit each row twice, once with each endpoint as ``vertex``."""
    return edges.withColumn("vertex", explode(array("src", "dst")))


def _bloom_filter_bits(vertex_col: str) -> list[Column]:
    template = "shiftleft(1L, int(xxhash64({}) >> {} & 63)) AS {}"
    return [
        expr(template.format(vertex_col, 6 * i, word))
        for i, word in enumerate(_BLOOM_FILTER_WORDS)
    ]


def _merge_bloom_filters(*filters: DataFrame) -> DataFrame:
    return (
        union_by_name(*filters)
        .groupBy("vertex")
        .agg(*(bit_or(w).alias(w) for w in _BLOOM_FILTER_WORDS))
    )


def _build_neighbor_filters(changed_edges: DataFrame, adjacency: DataFrame) -> Sized:
    """Build a Bloom filter for each endpoint of a changed edge.

    Each filter holds the opposite endpoints of the vertex's changed edges and all their neighbours.
    """
    changed_adjacency = symmetrize_edges(changed_edges)
    full_adjacency = union_by_name(
        adjacency.select("vertex", "neighbor"), changed_adjacency
    )
    neighbor_filters = _merge_bloom_filters(
        full_adjacency.select("vertex", *_bloom_filter_bits("neighbor"))
    )
    with_filters = HotKeys.of(changed_adjacency, ["vertex"]).join(
        changed_adjacency, neighbor_filters, ["vertex"]
    )
    words = (
        bit.bitwiseOR(col(w))
        for bit, w in zip(_bloom_filter_bits("vertex"), _BLOOM_FILTER_WORDS)
    )
    endpoint_filters = with_filters.select("neighbor", *words).toDF(
        "vertex", *_BLOOM_FILTER_WORDS
    )
    return snapshot(_merge_bloom_filters(endpoint_filters))


def find_affected_edges(changed_edges: DataFrame, known_edges: DataFrame) -> DataFrame:
    """Return a superset of the known edges, or events, that share a triangle with a changed edge.

    ``known_edges`` must be keyed with ``key_by_both_endpoints``. Only rows keyed by an endpoint of
    a changed edge are returned, so an edge may appear twice. The row's other endpoint must equal
    or be adjacent to the changed edge's other endpoint. This is checked with a small Bloom filter,
    plus a join for hubs, whose filters saturate.
    """
    adjacency = known_edges.selectExpr(
        "* EXCEPT (src, dst)", "if(vertex = src, dst, src) AS neighbor"
    )
    filters = _build_neighbor_filters(changed_edges, adjacency)
    # Assign few vertices per task, since a task processes every edge of its vertices.
    num_tasks = Limits.of(known_edges).tasks_to_hold(filters.rows * LOW_DEGREE // 4)
    matches = skew_aware_join(adjacency, filters, ["vertex"], tasks=num_tasks)
    for bit, word in zip(_bloom_filter_bits("neighbor"), _BLOOM_FILTER_WORDS):
        matches = matches.filter(bit.bitwiseAND(col(word)) != 0)
    candidates = snapshot(matches.drop(*_BLOOM_FILTER_WORDS)).frame
    hubs = HotKeys.of(candidates, ["vertex"])
    if hubs:
        flagged_changes = hubs.mark(changed_edges, ["src"], "src_is_hub")
        hub_changes = hubs.mark(flagged_changes, ["dst"], "dst_is_hub").filter(
            "src_is_hub OR dst_is_hub"
        )
        opposite_endpoints = snapshot(
            hub_changes.selectExpr("if(src_is_hub, dst, src) AS vertex").distinct()
        )
        opposite_neighbors = skew_aware_join(
            candidates, opposite_endpoints, ["vertex"], "semi", hubs
        ).select("neighbor")
        reachable = snapshot(
            union_by_name(
                opposite_neighbors, explode_endpoints(hub_changes, name="neighbor")
            ).distinct()
        )
        hub_edges, non_hub_edges = hubs.separate(candidates, ["vertex"])
        candidates = union_by_name(
            non_hub_edges, skew_aware_join(hub_edges, reachable, ["neighbor"], "semi")
        )
    return candidates.select(*canonical_endpoints("vertex", "neighbor"), "*").drop(
        "vertex", "neighbor"
    )


def triangle_presence(search: TriangleSearch) -> DataFrame:
    """Return ``*keys, presence`` for each triangle. Edges must have a ``presence`` column."""
    presence = expr(" & ".join(TRIANGLE_EDGES))
    return search.sides("presence").select(*search.keys, presence.alias("presence"))


def count_graph_changes(graph: Graph) -> DataFrame:
    """Count added and removed edges, and kept, created and destroyed triangles, in one row."""

    def flag_by_presence(df: DataFrame, **masks: int) -> DataFrame:
        return df.selectExpr(
            *(f"int(presence = {mask}) {name}" for name, mask in masks.items())
        )

    return sum_by_key(
        (),
        flag_by_presence(graph.edges.frame, edges_added=AFTER, edges_removed=BEFORE),
        flag_by_presence(
            triangle_presence(TriangleSearch.of(graph)),
            triangles_kept=BEFORE | AFTER,
            triangles_created=AFTER,
            triangles_destroyed=BEFORE,
        ),
    )


def triangle_count_update(
    records: DataFrame, change_log: DataFrame, triangles_before: int | None = None
) -> DataFrame:
    """Return one row comparing the graph before and after all changes.

    Columns: ``edges_added, edges_removed, triangles_before, triangles_created,
    triangles_destroyed, triangles_after``. If ``triangles_before`` is given, only the neighbourhood
    of the changed edges is searched. Otherwise, all counts come from one search of the full graph.
    """
    edges = canonicalize_edges(records)
    new_events = edge_events(change_log)
    if triangles_before is None:
        count_before = col("triangles_kept") + col("triangles_destroyed")
    else:
        count_before = lit(triangles_before).cast("long")
        edges = find_affected_edges(new_events, key_by_both_endpoints(edges))
    graph = Graph(compute_edge_presence(edges, new_events))
    count_after = count_before + col("triangles_created") - col("triangles_destroyed")
    return count_graph_changes(graph).select(
        "edges_added",
        "edges_removed",
        count_before.alias("triangles_before"),
        "triangles_created",
        "triangles_destroyed",
        count_after.alias("triangles_after"),
    )


def _build_edge_timelines(records: DataFrame, dated_events: DataFrame) -> DataFrame:
    """Return ``src, dst, flips``: the sorted days an edge is alternately added and removed."""
    daily_states = (
        dated_events.groupBy("src", "dst", "day")
        .agg(latest_event_agg()["is_added"].alias("present"))
        .groupBy("src", "dst")
        .agg(expr("sort_array(collect_list(struct(day, present))) AS days"))
    )
    initial_edges = (
        canonicalize_edges(records).distinct().withColumn("start", lit([_START_DAY]))
    )
    was_present = "coalesce(get(days, index - 1).present, start IS NOT NULL)"
    transition_days = f"filter(days, (day, index) -> day.present <> {was_present}).day"
    return initial_edges.join(daily_states, ["src", "dst"], "full").selectExpr(
        "src",
        "dst",
        f"concat(coalesce(start, array()), coalesce({transition_days}, array())) AS flips",
    )


def _compute_triangle_deltas(triangle_timelines: DataFrame) -> DataFrame:
    """Return ``day, triangles``: +1 when three edge timelines start overlapping, -1 when they stop."""

    def all_edges_present(day: str) -> str:
        transition_counts = (
            f"size(filter({edge}, flip -> flip <= {day}))" for edge in TRIANGLE_EDGES
        )
        return f"({' & '.join(transition_counts)} & 1)"

    # Most triangles never lose an edge, so they need only one delta, when their last edge is added.
    days = "if(is_lasting, array(array_max(flips)), array_distinct(flips))"
    delta = f"if(is_lasting, 1, {all_edges_present('day')} - {all_edges_present('day - 1')})"
    return (
        triangle_timelines.withColumn("flips", concat(*TRIANGLE_EDGES))
        .withColumn(
            "is_lasting",
            expr(" AND ".join(f"size({edge}) = 1" for edge in TRIANGLE_EDGES)),
        )
        .selectExpr("*", f"explode({days}) AS day")
        .selectExpr("day", f"{delta} AS triangles")
    )


def daily_triangle_counts(records: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute exact edge and triangle counts at the end of each UTC day with a change.

    Returns ``changed_on, edges, triangles``. The union of all daily graphs is searched once,
    regardless of the number of days.
    """
    events = edge_events(change_log).withColumn(
        "day", unix_date(utc_date("changed_at"))
    )
    graph = Graph(_build_edge_timelines(records, events))
    transitions = graph.edges.frame.selectExpr("posexplode(flips) AS (index, day)")
    edge_deltas = transitions.selectExpr("day", "if(index % 2 = 0, 1, -1) AS edges")
    triangle_deltas = _compute_triangle_deltas(TriangleSearch.of(graph).sides("flips"))
    changes = events.select("day", lit(1).alias("changes"))
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("day")
    return (
        sum_by_key(["day"], edge_deltas, triangle_deltas, changes)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("edges", "triangles")
            }
        )
        .filter(col("changes") > 0)
        .select(date_from_unix_date("day").alias("changed_on"), "edges", "triangles")
    )
