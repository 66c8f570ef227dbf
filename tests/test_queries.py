"""Check every standard query against an independent reference implementation.

Queries expressible in SQL are compared with their SQL run in DuckDB, and the rest with the pure
Python implementations in ``expected``. Each runs on generated and empty tables under default
limits, and on small edge-case tables under limits that force the plans for large and skewed data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymesh.queries import (
    accuracy,
    changes,
    edges,
    estimates,
    frequencies,
    reports,
    sketches,
    streams,
    triangles,
)
from tallymesh.queries.catalog import standard_queries
from tests import samples
from tests.expected import ExpectedResults
from tests.helpers import assert_rows_equal, rows

QUERIES = standard_queries()

SQL_BY_QUERY = {
    "read_edges": edges.EDGE_RECORDS_SQL,
    "edge_file_validation": edges.EDGE_FILE_VALIDATION_SQL,
    "count_edges": edges.EDGE_COUNTS_SQL,
    "simple_edges": edges.SIMPLE_EDGES_SQL,
    "adjacency": edges.ADJACENCY_SQL,
    "degree_distribution": edges.DEGREE_DISTRIBUTION_SQL,
    "color_edges": edges.COLORED_EDGES_SQL,
    "monochromatic_edges": edges.MONOCHROMATIC_EDGES_SQL,
    "replicate_by_color_triple": edges.COLOR_TRIPLE_SUBGRAPHS_SQL,
    "count_triangles": triangles.TRIANGLE_COUNT_SQL,
    "count_triangles_by_graph": triangles.TRIANGLE_COUNT_BY_GRAPH_SQL,
    "list_triangles": triangles.TRIANGLE_LIST_SQL,
    "triangles_by_color_triple": triangles.TRIANGLES_BY_COLOR_TRIPLE_SQL,
    "exact_triangles_by_colors": triangles.TRIANGLE_TOTAL_SQL,
    "copurchase_triangles": triangles.COPURCHASE_TRIANGLES_SQL,
    "vertex_clustering": triangles.VERTEX_CLUSTERING_SQL,
    "transitivity_by_graph": triangles.TRANSITIVITY_BY_GRAPH_SQL,
    "top_triangle_vertices": triangles.TOP_TRIANGLE_VERTICES_SQL,
    "edge_support": triangles.EDGE_SUPPORT_SQL,
    "closing_triangles": triangles.CLOSING_TRIANGLES_SQL,
    "link_recommendations": triangles.LINK_RECOMMENDATIONS_SQL,
    "approx_triangles_by_colors": estimates.COLORING_RUNS_SQL,
    "merge_edge_changes": changes.CHANGED_GRAPH_SQL,
    "triangle_count_update": changes.TRIANGLE_COUNT_UPDATE_SQL,
    "daily_triangle_counts": changes.DAILY_TRIANGLE_COUNTS_SQL,
    "stream_triangle_count": changes.CHANGED_GRAPH_COUNTS_SQL,
    "filter_range": frequencies.ARRIVALS_IN_RANGE_SQL,
    "item_counts": frequencies.ITEM_COUNTS_SQL,
    "item_frequencies": frequencies.ITEM_FREQUENCIES_SQL,
    "top_k_items": frequencies.TOP_ITEMS_SQL,
    "daily_top_items": frequencies.DAILY_TOP_ITEMS_SQL,
    "exact_f2": frequencies.EXACT_F2_SQL,
    "frequency_power_law_fit": frequencies.POWER_LAW_FIT_SQL,
    "frequency_table_upsert": frequencies.FREQUENCY_TABLE_SQL,
    "sketch_updates": sketches.SKETCH_UPDATES_SQL,
    "count_sketch": sketches.COUNT_SKETCH_SQL,
    "merge_sketches": sketches.SKETCH_PER_PORT_SQL,
    "estimate_frequencies": sketches.RANGE_ESTIMATES_SQL,
    "top_k_estimates": accuracy.TOP_ITEM_ESTIMATES_SQL,
    "top_k_error": accuracy.TOP_ITEM_ERRORS_SQL,
    "sketch_width_search": accuracy.WIDTH_SEARCH_SQL,
    "read_item_stream": streams.PARSED_ITEMS_SQL,
    "stream_item_counts": streams.ITEM_TOTALS_SQL,
    "stream_frequencies": streams.RANGE_FREQUENCIES_SQL,
    "stream_deduplicated_frequencies": streams.DEDUPLICATED_FREQUENCIES_SQL,
    "stream_count_sketch": streams.RANGE_SKETCH_SQL,
    "consume_until": streams.ADMISSION_LEDGER_SQL,
    "stream_batch_cap": streams.CAPPED_FREQUENCIES_SQL,
    "triangle_report_exact": reports.EXACT_TRIANGLE_REPORT_SQL,
}

# These columns have no exact expected value; the model and error-bound tests cover them.
SCORE_COLUMNS = {"spam_score", "link_score", "est_range_items"}


@pytest.fixture(scope="module", params=["generated", "empty", "odd"])
def outcome(request, spark, strained, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures with the expected results."""
    session = spark
    if request.param == "generated":
        data_dir = request.getfixturevalue("data_root") / "sf0.001"
    if request.param == "empty":
        data_dir = samples.write_tables(
            tmp_path_factory.mktemp("empty"), samples.empty_tables()
        )
    if request.param == "odd":
        data_dir = samples.write_tables(
            tmp_path_factory.mktemp("odd"), samples.standard_tables()
        )
        session = strained
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = (test.callspec.params for test in selected_tests)
    query_names = [case["name"] for case in cases if case["outcome"] == request.param]

    def run_query(name):
        return QUERIES[name](session, str(data_dir)).toArrow()

    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            name: pool.submit(run_query, name) for name in query_names
        }, ExpectedResults(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcome, name):
    futures, expected = outcome
    result = futures[name].result()
    if name in SQL_BY_QUERY:
        sql_result = expected.sql(SQL_BY_QUERY[name])
        assert result.column_names == sql_result.column_names
        assert_rows_equal(result, rows(sql_result))
    else:
        result_without_scores = result.drop_columns(
            list(SCORE_COLUMNS.intersection(result.column_names))
        )
        assert_rows_equal(result_without_scores, getattr(expected, name)())
