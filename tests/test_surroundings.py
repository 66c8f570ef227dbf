"""Tests for finding the stored edges affected by an edge change."""

from tallymesh.operators.changes import find_affected_edges, key_by_both_endpoints
from tests.helpers import frame, rows


def test_prunes_edges_that_share_no_triangle_with_changed_edge(spark):
    triangle_edges = [(1, 2), (1, 3), (2, 3)]
    leaf_edges = [
        (endpoint, 100 * endpoint + leaf) for endpoint in (1, 2) for leaf in range(10)
    ]
    stored_edges_df = key_by_both_endpoints(frame(spark, triangle_edges + leaf_edges))
    affected_edges = set(
        rows(find_affected_edges(frame(spark, [(1, 2)]), stored_edges_df))
    )
    assert set(triangle_edges) <= affected_edges
    assert len(affected_edges) <= len(triangle_edges) + 2
