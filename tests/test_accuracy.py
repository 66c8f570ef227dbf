"""Compare estimates with exact values to verify hash quality, which reusing the same hash cannot."""

import math
import statistics
from collections import Counter

import pytest

import tallymesh as tm
from tallymesh.operators.distinct import approx_distinct_items
from tallymesh.operators.estimates import adaptive_triangle_estimate
from tallymesh.queries.streams import stream_heavy_hitters
from tallymesh.sources.tables import read_table
from tests import naive, samples
from tests.helpers import frame, rows


@pytest.fixture(scope="module")
def records(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "graph_edges")


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "item_arrivals")


def test_single_color_or_partition_gives_exact_count(spark):
    records = frame(spark, samples.clique(range(6)))
    one_color = tm.RandomColoring(1)
    assert rows(tm.approx_triangles_by_partitions(records, parts=1)) == [(0, 15, 20)]
    assert rows(adaptive_triangle_estimate(records, one_color)) == [
        (15, 5, [20] * 5, 20, 0, True)
    ]


def test_consecutive_vertex_ids_do_not_bias_the_coloring(spark):
    triangle = frame(spark, samples.clique([1, 2, 3]))
    runs = tm.approx_triangles_by_colors(triangle, tm.RandomColoring(4), runs=4000)
    mean = statistics.fmean(estimate for (estimate,) in rows(runs.select("estimate")))
    assert mean == pytest.approx(1, abs=4 * math.sqrt(15 / 4000))


def test_explicit_coefficients_are_used_even_if_degenerate(spark):
    degenerate_coloring = tm.AffineColoring(4, [(1236, 567)], modulus=8192)
    records = frame(spark, samples.clique(range(5)))
    assert rows(tm.median_triangle_estimate(records, degenerate_coloring, runs=1)) == [
        (16 * 10,)
    ]


def test_triangle_estimates_are_within_error_bounds(records):
    support = naive.edge_support(naive.canonicalize_edges(rows(records))).values()
    exact = sum(support) / 3
    sum_of_squares = sum(count**2 for count in support)
    ((color_estimate,),) = rows(
        tm.median_triangle_estimate(records, tm.RandomColoring(4), runs=5)
    )
    assert abs(color_estimate - exact) <= 6 * math.sqrt(sum_of_squares)
    for _, _, partition_estimate in rows(
        tm.approx_triangles_by_partitions(records, parts=8, runs=3)
    ):
        assert abs(partition_estimate - exact) <= 4 * math.sqrt(63 * exact)


def test_edge_partitions_are_balanced_overall_and_for_hub_edges(records):
    edges = rows(tm.partition_edges(records, parts=4))
    ((hub, _),) = Counter(vertex for edge in edges for vertex in edge[:2]).most_common(
        1
    )
    for group in (edges, [edge for edge in edges if hub in edge[:2]]):
        sizes = Counter(partition_id for _, _, partition_id in group)
        assert all(
            abs(sizes[p] - len(group) / 4) <= 2 * math.sqrt(len(group))
            for p in range(4)
        )
    assert rows(tm.partition_edges(records, parts=4, seed=1)) != edges


def test_point_query_error_is_bounded_by_tail_norm(arrivals):
    freqs = tm.item_frequencies(arrivals)
    sketch = tm.count_sketch(arrivals, tm.SeededHashing(7, 4096))
    estimates = rows(tm.estimate_frequencies(sketch, freqs))
    tail_f2 = sum(freq**2 for freq in sorted(freq for _, freq, _ in estimates)[:-100])
    within_bound = [
        abs(estimate - freq) <= math.sqrt(tail_f2) / 10
        for _, freq, estimate in estimates
    ]
    assert statistics.fmean(within_bound) >= 0.99


def test_f2_estimate_is_accurate_for_skewed_and_uniform_streams(arrivals):
    exact = tm.exact_f2(tm.item_frequencies(arrivals, ["port"]), ["port"])
    estimates = tm.estimate_f2(
        tm.count_sketch(arrivals, tm.SeededHashing(7, 4096), ["port"])
    )
    expected = [row[-1] for row in rows(exact)]
    assert [row[-1] for row in rows(estimates)] == pytest.approx(expected, rel=0.05)


def test_finds_heavy_hitters_with_more_items_than_counters(spark, arrivals, data_root):
    freqs = dict(rows(tm.item_frequencies(arrivals)))
    total = sum(freqs.values())
    estimates = dict(
        rows(stream_heavy_hitters(spark, str(data_root / "sf0.01")).drop("total_items"))
    )
    assert estimates.keys() >= {
        item for item, freq in freqs.items() if freq >= 0.00225 * total
    }
    assert all(
        abs(estimate - freqs[item]) <= 0.00025 * total
        for item, estimate in estimates.items()
    )


def test_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    items = spark.range(300_000).selectExpr(
        "id div 100000 AS day", "id - day * 40000 AS item"
    )
    baseline = rows(approx_distinct_items(items, "day").drop("day_items"))
    expected = [(0, 100_000, 100_000), (1, 100_000, 160_000), (2, 100_000, 220_000)]
    assert baseline == [pytest.approx(counts, rel=0.03) for counts in expected]
    with_duplicates = items.union(items.filter("item % 3 = 0")).repartition(5, "item")
    assert (
        rows(approx_distinct_items(with_duplicates, "day").drop("day_items"))
        == baseline
    )
