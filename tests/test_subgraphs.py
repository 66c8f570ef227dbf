"""Color-triple subgraphs, partitioned to fit different per-task row limits."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import tallymesh as tm
from tallymesh.plans import limits
from tests import naive, samples
from tests.helpers import frame, rows
from tests.metrics import plan_metrics


@pytest.mark.parametrize("task_rows", [1_000_000, 100, 1])
def test_counts_are_independent_of_task_row_limit(spark, task_rows):
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS, task_rows)
    records = samples.random_records(60, 900, seed=3) + samples.EXTREME_TRIANGLE
    expected = Counter(
        tuple(sorted((5 * vertex + 1) % 8191 % 3 for vertex in triangle))
        for triangle in naive.triangles(naive.canonicalize_edges(records))
    )
    coloring = tm.AffineColoring(3, [(5, 1)])
    counts_df = tm.triangles_by_color_triple(
        frame(session, records), coloring, replicate=True
    )
    assert rows(counts_df) == sorted(
        (*triple, count) for triple, count in expected.items()
    )


def test_replicated_edges_are_shuffled_in_batches(spark):
    records = samples.clique(range(100))
    counts_df = tm.triangles_by_color_triple(
        frame(spark, records), tm.RandomColoring(9), True
    )
    assert sum(row[3] for row in rows(counts_df)) == 161_700
    assert max(plan_metrics(counts_df, "shuffleRecordsWritten")) <= len(records)


@pytest.mark.parametrize(
    "series", [tm.RandomColoring, lambda n: tm.AffineColoring(n, [(-7, 9)])]
)
def test_color_among_matches_coloring_with_fewer_colors(spark, series):
    vertex = col("id") * 2**55
    match_exprs = (
        series(32).color_among(vertex, lit(num_colors))
        == series(num_colors).color(vertex, lit(0))
        for num_colors in (1, 9, 32)
    )
    assert set(rows(spark.range(-99, 99).select(*match_exprs))) == {(True, True, True)}
