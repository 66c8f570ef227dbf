"""Triangle counting and Count Sketches for large graphs and streams, on Spark.

This module exports the main public API. See ``tallymesh.queries`` for usage examples.
"""

from tallymesh.functions.colorings import AffineColoring, RandomColoring
from tallymesh.functions.sketch_hashing import AffineHashing, SeededHashing
from tallymesh.operators.accuracy import sketch_report, top_k_error, top_k_estimates
from tallymesh.operators.closure import closing_triangles
from tallymesh.operators.clustering import edge_support, transitivity, vertex_clustering
from tallymesh.operators.cohesion import (
    k_core,
    k_truss,
    triangle_communities,
    truss_numbers,
)
from tallymesh.operators.estimates import (
    approx_triangles_by_colors,
    approx_triangles_by_partitions,
    median_triangle_estimate,
)
from tallymesh.operators.frequencies import (
    filter_range,
    item_counts,
    item_frequencies,
    top_k,
)
from tallymesh.operators.graph import adjacency, count_edges, simple_edges
from tallymesh.operators.moments import estimate_f2, exact_f2
from tallymesh.operators.ranges import estimate_range_counts, range_summaries
from tallymesh.operators.recommendations import link_recommendations
from tallymesh.operators.sketches import (
    CountSketch,
    count_sketch,
    estimate_frequencies,
    merge_sketches,
    sketch_updates,
)
from tallymesh.operators.subgraphs import (
    color_edges,
    exact_triangles_by_colors,
    monochromatic_edges,
    partition_edges,
    replicate_by_color_triple,
    triangles_by_color_triple,
)
from tallymesh.operators.triangles import count_triangles, list_triangles
from tallymesh.plans.scratch import temporary_snapshots
from tallymesh.reports.sketch import socket_sketch_report, stream_sketch_report
from tallymesh.reports.triangles import (
    compare_triangle_estimators,
    subgraph_budget_report,
    triangle_report,
)
from tallymesh.sources.archives import Archive
from tallymesh.sources.streams import read_item_stream
from tallymesh.sources.text import read_edges
from tallymesh.storage.sketch_archive import load_sketches, save_sketches
from tallymesh.streaming.counts import stream_frequencies, stream_item_counts
from tallymesh.streaming.sketches import stream_count_sketch
from tallymesh.streaming.summary import consume_until

__all__ = [
    "AffineColoring",
    "AffineHashing",
    "Archive",
    "CountSketch",
    "RandomColoring",
    "SeededHashing",
    "adjacency",
    "approx_triangles_by_colors",
    "approx_triangles_by_partitions",
    "closing_triangles",
    "color_edges",
    "compare_triangle_estimators",
    "consume_until",
    "count_edges",
    "count_sketch",
    "count_triangles",
    "edge_support",
    "estimate_f2",
    "estimate_frequencies",
    "estimate_range_counts",
    "exact_f2",
    "exact_triangles_by_colors",
    "filter_range",
    "item_counts",
    "item_frequencies",
    "k_core",
    "k_truss",
    "link_recommendations",
    "list_triangles",
    "load_sketches",
    "median_triangle_estimate",
    "merge_sketches",
    "monochromatic_edges",
    "partition_edges",
    "range_summaries",
    "read_edges",
    "read_item_stream",
    "replicate_by_color_triple",
    "save_sketches",
    "simple_edges",
    "sketch_report",
    "sketch_updates",
    "socket_sketch_report",
    "stream_count_sketch",
    "stream_frequencies",
    "stream_item_counts",
    "stream_sketch_report",
    "subgraph_budget_report",
    "temporary_snapshots",
    "top_k",
    "top_k_error",
    "top_k_estimates",
    "transitivity",
    "triangle_communities",
    "triangle_report",
    "triangles_by_color_triple",
    "truss_numbers",
    "vertex_clustering",
]
