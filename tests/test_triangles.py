"""Tests for exact graph operators against hand-computed or brute-force results."""

import random
from itertools import combinations
from math import comb

import pytest

import tallymesh as tm
from tallymesh.operators.baskets import cooccurrence_triangles
from tallymesh.operators.changes import (
    edge_events,
    find_affected_edges,
    triangle_count_update,
    key_by_both_endpoints,
)
from tallymesh.operators.clustering import top_triangle_vertices
from tallymesh.plans import limits
from tests import naive, samples
from tests.helpers import timestamp_at, frame, rows

KEYED_EDGE_SCHEMA = "name string, src long, dst long"


def test_graphs_with_known_counts(spark):
    rim_vertices = range(1, 1001)
    graphs = {
        "bowtie": [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)],
        "clique": samples.clique(range(40)),
        "dirty": [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)],
        "extreme ids": samples.EXTREME_TRIANGLE,
        "no edge": samples.NULL_AND_SELF_LOOP_EDGES,
        "square": [(1, 2), (2, 3), (3, 4), (4, 1)],
        "wheel": [(0, v) for v in rim_vertices]
        + [(v, v % 1000 + 1) for v in rim_vertices],
    }
    edges_df = frame(
        spark,
        [(name, *e) for name, edges in graphs.items() for e in edges],
        KEYED_EDGE_SCHEMA,
    )
    assert rows(tm.count_triangles(edges_df, ["name"])) == [
        ("bowtie", 5, 6, 2),
        ("clique", 40, comb(40, 2), comb(40, 3)),
        ("dirty", 3, 3, 1),
        ("extreme ids", 3, 3, 1),
        ("no edge", 0, 0, 0),
        ("square", 4, 4, 0),
        ("wheel", 1001, 2000, 1000),
    ]


def test_random_graphs_from_sparse_to_dense(any_session):
    graphs = {
        str(size): samples.random_records(60, size, size)
        for size in range(40, 2000, 150)
    }
    records = [(name, *record) for name, edges in graphs.items() for record in edges]
    simple_graphs = naive.group_edges_by_graph(records).items()
    expected = [
        (name, *vertices)
        for name, edges in simple_graphs
        for vertices in naive.triangles(edges)
    ]
    int_edges_df = frame(any_session, records, "name string, src int, dst int")
    assert rows(tm.list_triangles(int_edges_df, ["name"])) == sorted(expected)


@pytest.mark.parametrize(
    "analysis, expected",
    [
        (tm.count_edges, [(0, 0, 0, 0, 0, 0)]),
        (tm.count_triangles, [(0, 0, 0)]),
        (tm.transitivity, [(0, 0, None, None)]),
        (tm.triangle_communities, []),
        (lambda df: tm.k_truss(df, 3), []),
        (lambda df: tm.median_triangle_estimate(df, tm.RandomColoring(2), 3), [(0,)]),
    ],
)
def test_empty_graph(spark, analysis, expected):
    assert rows(analysis(frame(spark, []))) == expected


def test_adjacency_splits_high_degree_vertices_into_blocks(any_session):
    records = samples.dirty_graph()
    expected = [
        (vertex, start // 4, len(neighbors), sorted(neighbors)[start : start + 4])
        for vertex, neighbors in naive.neighbors(
            naive.canonicalize_edges(records)
        ).items()
        for start in range(0, len(neighbors), 4)
    ]
    assert rows(tm.adjacency(frame(any_session, records), block_size=4)) == sorted(
        expected
    )


def test_replication_preserves_counts_per_color_triple(spark):
    edges_df = frame(spark, samples.dirty_graph())
    coloring = tm.RandomColoring(4, seed=9)
    baseline_counts = rows(tm.triangles_by_color_triple(edges_df, coloring))
    assert (
        rows(tm.triangles_by_color_triple(edges_df, coloring, replicate=True))
        == baseline_counts
    )
    assert sum(row[3] for row in baseline_counts) == len(
        naive.triangles(naive.canonicalize_edges(rows(edges_df)))
    )


def test_top_triangle_vertices_for_single_graph(spark):
    bowtie_df = frame(spark, [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)])
    assert rows(top_triangle_vertices(bowtie_df, k=2)) == [
        (1, 2, 1, 0.5),
        (3, 1, 2, 1.0),
    ]


def test_incremental_count_update_matches_full_recompute(spark):
    edges_df = frame(spark, samples.clique(range(4)) + samples.clique(range(10, 15)))
    changes = [
        (0, 1, False),
        (2, 1, False),
        (7, 8, True),
        (7, 3, True),
        (8, 3, True),
        (0, 2, True),
    ]
    changes_df = frame(
        spark,
        [(i, *c, timestamp_at(), timestamp_at()) for i, c in enumerate(changes)],
        "edge_changes",
    )
    expected = [(3, 2, 14, 1, 3, 12)]
    assert rows(triangle_count_update(edges_df, changes_df)) == expected
    assert (
        rows(triangle_count_update(edges_df, changes_df, triangles_before=14))
        == expected
    )


def test_change_at_high_degree_vertex_affects_few_edges(spark):
    session = spark.newSession()
    session.conf.set(limits.HOT_KEY_ROWS, 50)
    fan_df = frame(
        session,
        [(0, v) for v in range(1, 200)] + samples.band_graph(range(1, 200), reach=1),
    )
    changes = [(0, 7, False), (0, 500, True), (500, 90, True)]
    changes_df = frame(
        session,
        [(i, *c, timestamp_at(), timestamp_at()) for i, c in enumerate(changes)],
        "edge_changes",
    )
    assert (
        find_affected_edges(edge_events(changes_df), key_by_both_endpoints(fan_df))
        .distinct()
        .count()
        <= 10
    )
    assert rows(triangle_count_update(fan_df, changes_df, triangles_before=198)) == [
        (2, 1, 198, 1, 2, 197)
    ]


def basket_graph_size(spark, baskets, block_size):
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = frame(spark, records, "basket long, item long")
    return rows(cooccurrence_triangles(baskets_df, "basket", "item", block_size))


@pytest.mark.parametrize("large", [range(7, 16), [40, 35, 33, *[5] * 12]])
def test_counts_are_exact_for_overlapping_implicit_blocked_and_small_baskets(
    any_session, large
):
    rng = random.Random(0)
    sizes = [*large, *[3] * 60, 1]
    baskets = [rng.sample(range(90), size) for size in sizes] + [[500] * 9]
    edges = naive.canonicalize_edges(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = (len(naive.neighbors(edges)), len(edges), len(naive.triangles(edges)))
    assert basket_graph_size(any_session, baskets, block_size=3) == [expected]


def test_oversized_basket_does_not_materialize_pairs(spark):
    size = 100_000
    expected = (size + 1, comb(size, 2) + 2, comb(size, 3) + 1)
    assert basket_graph_size(
        spark, [range(size), [0, -1], [1, -1]], block_size=256
    ) == [expected]


def test_multiple_oversized_baskets_do_not_materialize_pairs(spark):
    size, overlap = 20_000, 5_000
    baskets = [
        range(start, start + size) for start in range(0, 150_000, size - overlap)
    ]
    edge_count, triangle_count = (
        10 * comb(size, n) - 9 * comb(overlap, n) for n in (2, 3)
    )
    assert basket_graph_size(spark, baskets, block_size=256) == [
        (155_000, edge_count, triangle_count)
    ]


def test_link_recommendations_do_not_enumerate_hub_neighbor_pairs(spark):
    size = 100_000
    star_df = spark.range(1, size + 1).selectExpr("0L AS src", "id AS dst")
    recommendations_df = tm.link_recommendations(
        star_df.union(frame(spark, [(1, 2), (2, 3), (2, 9)])), k=3
    )
    assert recommendations_df.count() == 3 * size
    assert rows(recommendations_df.filter("vertex IN (1, 2, 50)")) == [
        *[(1, 3, 1, 2), (1, 4, 3, 1), (1, 9, 2, 2)],
        *[(2, 4, 1, 1), (2, 5, 2, 1), (2, 6, 3, 1)],
        *[(50, 1, 1, 1), (50, 2, 2, 1), (50, 3, 3, 1)],
    ]


@pytest.mark.parametrize(
    "call",
    [
        lambda df: tm.RandomColoring(0),
        lambda df: tm.RandomColoring(2.0),
        lambda df: tm.AffineColoring(2, [(1, 2)], modulus=2**40),
        lambda df: tm.approx_triangles_by_colors(df, tm.AffineColoring(2, [(1, 2)]), 2),
        lambda df: tm.median_triangle_estimate(df, tm.RandomColoring(2), runs=0),
        lambda df: tm.partition_edges(df, parts=True),
        lambda df: tm.adjacency(df, block_size=0),
        lambda df: tm.k_truss(df, k=2),
    ],
)
def test_rejects_invalid_arguments(spark, call):
    with pytest.raises(ValueError):
        call(frame(spark, []))
