"""Operator tests on a small graph with hand-computed expected results.

The graph is triangle (1, 2, 3) plus edge (3, 4). The input has a duplicate, a self-loop and a null.
"""

from datetime import date

import pytest

import tallymesh as tm
from tallymesh.operators.changes import daily_triangle_counts
from tallymesh.operators.graph import degree_distribution
from tallymesh.sources.text import validate_edge_lines
from tests.helpers import timestamp_at, frame, rows

PARITY_COLORING = tm.AffineColoring(2, [(1, 0)])


@pytest.fixture
def kite(spark):
    return frame(spark, [(1, 2), (2, 1), (3, 2), (1, 3), (4, 3), (4, 4), (None, 1)])


def test_simple_edges_and_degrees(kite):
    assert rows(tm.simple_edges(kite)) == [(1, 2, 2), (1, 3, 1), (2, 3, 1), (3, 4, 1)]
    assert rows(degree_distribution(kite)) == [(1, 1, 0), (2, 2, 2), (3, 1, 3)]


def test_colored_and_monochromatic_edges(kite):
    expected = [
        (1, 2, 1, 0),
        (1, 3, 1, 1),
        (2, 1, 0, 1),
        (3, 2, 1, 0),
        (4, 3, 0, 1),
        (4, 4, 0, 0),
    ]
    assert rows(tm.color_edges(kite, PARITY_COLORING)) == expected
    assert rows(tm.monochromatic_edges(kite, PARITY_COLORING)) == [(1, 3, 1)]


def test_replicate_by_color_triple(kite):
    assert rows(tm.replicate_by_color_triple(kite, PARITY_COLORING)) == [
        *((0, 0, 1, *edge) for edge in [(1, 2), (2, 3), (3, 4)]),
        *((0, 1, 1, *edge) for edge in [(1, 2), (1, 3), (2, 3), (3, 4)]),
        (1, 1, 1, 1, 3),
    ]


def test_closing_triangles(spark, kite):
    result = tm.closing_triangles(
        kite, frame(spark, [(4, 1), (2, 3), (3, 4), (4, 9), (2, 2)])
    )
    assert rows(result.select("src", "dst", "is_edge", "common_neighbors")) == [
        (1, 4, False, 1),
        (2, 2, None, None),
        (2, 3, True, 1),
        (3, 4, True, 0),
        (4, 9, False, 0),
    ]


def test_daily_triangle_counts(spark, kite):
    changes = [
        (4, 2, True, 0),
        (1, 4, True, 1),
        (2, 3, False, 3),
        (1, 2, False, 3),
        (1, 2, True, 3),
    ]
    log = [
        (n, *change, timestamp_at(days=day), timestamp_at())
        for n, (*change, day) in enumerate(changes)
    ]
    assert rows(daily_triangle_counts(kite, frame(spark, log, "edge_changes"))) == [
        (date(2025, 3, 3), 5, 2),
        (date(2025, 3, 4), 6, 4),
        (date(2025, 3, 6), 5, 2),
    ]


def test_file_validation(spark):
    lines = [
        ("good", "1,2"),
        ("good", " 3 ,4,x"),
        *(("bad", line) for line in ("", "7", "a,b", "1,2")),
    ]
    counts = rows(validate_edge_lines(frame(spark, lines, "edge_lines")))
    assert counts == [("bad", 4, 1, 1, 1, 1, False), ("good", 2, 2, 0, 0, 0, True)]
