"""Tests that estimates fall within variance-based error bounds of the exact values.

Expected values do not use the library's hashes, so a poor hash or wrong scale factor is detected.
"""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from statistics import fmean

import pytest

import tallymesh as tm
from tallymesh.arguments import LONG_MAX, LONG_MIN
from tallymesh.queries.catalog import standard_queries
from tests import naive
from tests.expected import HOUR, SECOND_WEEK, ExpectedResults
from tests.helpers import frame, rows

ESTIMATE_QUERIES = (
    "approx_vertex_triangles",
    "approx_transitivity",
    "median_triangle_estimate_by_graph",
    "sketch_join_sizes",
    "sketch_frequency_changes",
    "sketch_hub_vertices",
    "stream_hourly_f2",
    "stream_heavy_hitters",
)


@pytest.fixture(scope="module")
def exact(data_root):
    return ExpectedResults(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_query(name):
        return rows(standard_queries()[name](spark, str(data_root / "sf0.01")))

    with ThreadPoolExecutor() as pool:
        return dict(zip(ESTIMATE_QUERIES, pool.map(run_query, ESTIMATE_QUERIES)))


def sum_of_squares(values):
    return sum(value**2 for value in values)


def support_l2_norm(edges):
    return math.sqrt(sum_of_squares(naive.edge_support(edges).values()))


def test_vertex_triangles(results, exact):
    triangle_counts = Counter(chain(*naive.triangles(exact.edges)))
    variance = Counter()
    for edge, support in naive.edge_support(exact.edges).items():
        variance.update(dict.fromkeys(edge, support**2))
    estimates = results["approx_vertex_triangles"]
    assert (
        fmean(
            abs(e - triangle_counts[v]) <= 5 * math.sqrt(variance[v])
            for v, _, e in estimates
        )
        >= 0.98
    )
    error = abs(sum(e for _, _, e in estimates) - triangle_counts.total()) / 3
    assert error <= 0.01 * triangle_counts.total() / 3 + 6 * support_l2_norm(
        exact.edges
    )


def test_transitivity(results, exact):
    ((_, triangles, degree_squares, _),) = results["approx_transitivity"]
    expected = len(naive.triangles(exact.edges))
    assert abs(triangles - expected) <= 0.01 * expected + 6 * support_l2_norm(
        exact.edges
    )
    assert degree_squares == pytest.approx(
        sum_of_squares(map(len, exact.neighbors.values())), rel=0.1
    )


def test_triangles_by_graph(results, exact):
    estimates = [
        (exact.graphs[g], e) for g, _, e in results["median_triangle_estimate_by_graph"]
    ]
    assert (
        fmean(
            abs(e - len(naive.triangles(g))) <= 5 * support_l2_norm(g)
            for g, e in estimates
        )
        >= 0.95
    )


def test_join_sizes(results, exact):
    freqs_by_port = defaultdict(Counter)
    for port, item, _, _ in exact.arrivals:
        freqs_by_port[port][item] += 1
    for a, b, _, _, estimate in results["sketch_join_sizes"]:
        expected = sum(
            freq * freqs_by_port[b][item] for item, freq in freqs_by_port[a].items()
        )
        norm_product = math.sqrt(
            sum_of_squares(freqs_by_port[a].values())
            * sum_of_squares(freqs_by_port[b].values())
        )
        assert abs(estimate - expected) <= 0.1 * norm_product


def test_frequency_changes(results, exact):
    deltas, total = Counter(), len(exact.items)
    for _, item, _, received_at in exact.arrivals:
        deltas[item] += 1 if received_at >= SECOND_WEEK else -1
    estimates = {
        item: change for item, change, _ in results["sketch_frequency_changes"]
    }
    assert estimates.keys() >= {
        item for item, delta in deltas.items() if abs(delta) >= 0.0013 * total
    }
    assert (
        max(abs(change - deltas[item]) for item, change in estimates.items())
        <= 0.0003 * total
    )


def test_hub_vertices(results, exact):
    degrees = Counter(chain(*rows(exact.sql("FROM graph_edges WHERE src <> dst"))))
    tolerance = math.sqrt(sum_of_squares(sorted(degrees.values())[:-100])) / 40
    estimates = {
        vertex: estimate for vertex, _, estimate in results["sketch_hub_vertices"]
    }
    assert (
        max(abs(estimate - degrees[vertex]) for vertex, estimate in estimates.items())
        <= tolerance
    )
    assert (
        max(degrees[v] for v in degrees.keys() - estimates)
        <= min(map(degrees.get, estimates)) + 2 * tolerance
    )


def test_hourly_f2(results, exact):
    freqs_by_hour = defaultdict(Counter)
    for _, item, sent_at, received_at in exact.arrivals:
        if sent_at and received_at - sent_at <= HOUR:
            freqs_by_hour[sent_at.replace(minute=0, second=0, microsecond=0)][item] += 1
    for hour, on_time, _, estimate in results["stream_hourly_f2"]:
        assert estimate == (
            pytest.approx(naive.f2(freqs_by_hour[hour]), rel=0.2) if on_time else None
        )


def test_heavy_hitters(results, exact):
    freqs = Counter(exact.items)
    total = len(exact.items)
    estimates = {
        item: estimate for item, estimate, _ in results["stream_heavy_hitters"]
    }
    assert estimates.keys() >= {
        item for item, freq in freqs.items() if freq >= 0.0025 * total
    }
    assert (
        max(abs(estimate - freqs[item]) for item, estimate in estimates.items())
        <= 0.0005 * total
    )


def test_range_counts_for_sorted_items_beyond_float_precision(spark):
    base, size = 2**62, 600_000
    items = spark.range(size).selectExpr(
        "1 AS port", f"{base} + if(id % 3 = 0, 7, id) AS item"
    )
    expected = {
        (1, base + 7, base + 7): size / 3,
        (1, base + 8, base + 9): 1,
        (1, base + 300_000, LONG_MAX): size / 3,
        (1, LONG_MIN, LONG_MAX): size,
        (2, LONG_MIN, LONG_MAX): 0,
        (1, 5, 4): None,
        (None, 4, 5): None,
    }
    summaries = tm.range_summaries(items, ["port"])
    assert len(summaries.first().summary) < 64_000
    range_queries = frame(
        spark, list(expected), "port int, range_left long, range_right long"
    )
    estimates = {
        row[:3]: row[4]
        for row in rows(tm.estimate_range_counts(summaries, range_queries, ["port"]))
    }
    assert estimates == pytest.approx(expected, abs=0.005 * size)
