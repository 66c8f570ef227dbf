"""Frequencies and sketch operations, with widths small enough to force hash collisions."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, exp, lit

import tallymesh as tm
from tallymesh.arguments import LONG_MAX, LONG_MIN
from tallymesh.operators.accuracy import sketch_width_search
from tallymesh.operators.frequencies import power_law_fit
from tallymesh.operators.heavy_items import history_guided_sketch
from tallymesh.operators.moments import trailing_f2
from tallymesh.operators.sketches import estimate_range
from tests import naive, samples
from tests.helpers import assert_rows_equal, timestamp_at, frame, item_frame, rows

ITEMS = samples.skewed_items(300)
NARROW_HASHING = tm.SeededHashing(depth=4, width=5)
SHORT_STREAM = [3, 1, 3, 9, 2, 3, 1, 2, 0, 5]


@pytest.fixture
def short_stream(spark):
    return frame(spark, enumerate(SHORT_STREAM), "position long, item long")


def test_exact_counts_for_short_stream(short_stream):
    assert rows(tm.item_counts(short_stream, 1, 5)) == [(10, 8, 4, 5)]
    assert rows(tm.item_counts(short_stream, LONG_MIN, LONG_MAX)) == [(10, 10, 6, None)]
    freqs_df = tm.item_frequencies(tm.filter_range(short_stream, 1, 5))
    assert rows(freqs_df) == [(1, 2), (2, 2), (3, 3), (5, 1)]
    assert rows(tm.exact_f2(freqs_df)) == [(8, 18, 18 / 64)]


def test_top_k_breaks_ties_by_latest_arrival_or_smallest_item(short_stream):
    freqs_with_arrival_df = tm.item_frequencies(short_stream, arrival=["position"])
    assert rows(tm.top_k(freqs_with_arrival_df, 2)) == [(2, 2, 2), (3, 3, 1)]
    assert rows(tm.top_k(tm.item_frequencies(short_stream), 2)) == [
        (1, 2, 2),
        (3, 3, 1),
    ]


def test_estimates_truncate_toward_zero_and_may_be_negative(any_session):
    sketch = tm.count_sketch(item_frame(any_session, [*ITEMS, None]), NARROW_HASHING)
    expected = naive.Sketch(Counter(ITEMS), NARROW_HASHING)
    assert rows(sketch.counters()) == expected.counters()
    estimates = rows(estimate_range(sketch, LONG_MAX - 60, LONG_MAX))
    assert estimates == [
        (i, expected.estimate(i)) for i in range(LONG_MAX - 60, LONG_MAX + 1)
    ]
    assert min(estimate for _, estimate in estimates) < 0


def test_point_queries_on_keyed_sketches_preserve_all_input_rows(any_session):
    schema = "port int, item long"
    sketch = tm.count_sketch(
        frame(any_session, [(1, 7), (1, 7), (2, 7)], schema), NARROW_HASHING, ["port"]
    )
    requests_df = frame(
        any_session, [(1, 7)] * 20 + [(2, 7), (3, 7), (3, None), (None, 7)], schema
    )
    expected = [(1, 7, 2)] * 20 + [(2, 7, 1), (3, 7, 0), (3, None, None), (None, 7, 0)]
    assert rows(tm.estimate_frequencies(sketch, requests_df)) == expected


def test_merged_partial_sketches_match_full_sketch(spark):
    partial_sketches = [
        tm.count_sketch(item_frame(spark, ITEMS[start::3]), NARROW_HASHING)
        for start in range(3)
    ]
    merged = tm.merge_sketches(*partial_sketches)
    assert (
        rows(merged.counters())
        == naive.Sketch(Counter(ITEMS), NARROW_HASHING).counters()
    )
    assert rows(merged.item_counts()) == [(len(ITEMS),)]


@pytest.mark.parametrize("other", [(4, 6), (3, 5), (4, 5, 1)])
def test_merge_rejects_sketches_with_different_hashing(short_stream, other):
    sketches = [
        tm.count_sketch(short_stream, h)
        for h in (NARROW_HASHING, tm.SeededHashing(*other))
    ]
    with pytest.raises(ValueError, match="cannot merge"):
        tm.merge_sketches(*sketches)


def test_top_k_error_averages_over_available_items(short_stream):
    freqs_df = tm.item_frequencies(short_stream)
    expected_error = naive.sketch_report(SHORT_STREAM, NARROW_HASHING, 0, 9, k=10)[-1]
    assert expected_error > 0
    sketch = tm.count_sketch(freqs_df, NARROW_HASHING, weight="freq")
    assert_rows_equal(tm.top_k_error(freqs_df, sketch, [10]), [(10, 6, expected_error)])


def test_counts_are_zero_and_ratios_null_without_items(spark):
    freqs_df = tm.item_frequencies(item_frame(spark, [None]))
    assert rows(tm.sketch_report(freqs_df, NARROW_HASHING, 1, 5, k=3)) == [
        (0, 0, 0, 5, None, None, None)
    ]
    assert rows(
        tm.top_k_error(freqs_df, tm.count_sketch(freqs_df, NARROW_HASHING), [3])
    ) == [(3, 0, None)]


def test_folded_sketches_match_sketches_built_at_each_width(spark):
    arrivals_df = frame(spark, enumerate(ITEMS), "position long, item long")
    freqs_df = tm.item_frequencies(arrivals_df, arrival=["position"])
    reports = {
        width: naive.sketch_report(
            ITEMS, tm.SeededHashing(4, width), LONG_MIN, LONG_MAX, k=9
        )
        for width in (5, 10, 20)
    }
    search_df = sketch_width_search(
        freqs_df, NARROW_HASHING, k=9, target=0.0, max_width=39
    )
    assert_rows_equal(
        search_df, [(width, report[-1], False) for width, report in reports.items()]
    )


def test_f2_does_not_overflow_beyond_64_bits(spark):
    large_freq = 3 * 10**12 + 1
    daily_freqs = [
        (timestamp_at().date(), 1, large_freq),
        (timestamp_at(days=1).date(), 2, 3),
        (timestamp_at(days=2).date(), 2, 4),
    ]
    freqs_df = frame(spark, daily_freqs, "day date, item long, freq long")
    assert rows(tm.exact_f2(freqs_df))[0][1] == Decimal(large_freq**2 + 25)
    windows_df = trailing_f2(
        tm.count_sketch(freqs_df, NARROW_HASHING, ["day"], "freq"), "day", days=2
    )
    assert rows(windows_df)[-1] == (timestamp_at(days=2).date(), 7, 1.0)


def test_reserved_items_are_counted_exactly_and_excluded_from_sketch(spark):
    history = [(False, 27183), (False, 27183), (False, 100)]
    items_df = frame(
        spark, history + [(True, item) for item in ITEMS], "live boolean, item long"
    )
    unreserved_sketch = naive.Sketch(
        Counter(item for item in ITEMS if item != 27183), NARROW_HASHING
    )
    expected = [
        (
            item,
            freq,
            item == 27183,
            freq if item == 27183 else unreserved_sketch.estimate(item),
        )
        for item, freq in Counter(ITEMS).items()
    ]
    assert_rows_equal(
        history_guided_sketch(items_df, col("live"), NARROW_HASHING, reserve=1),
        expected,
    )


def test_power_law_fits(spark):
    zipf_rows = [("zipf", rank, 3600 // rank**2) for rank in range(1, 7)]
    uniform_df = spark.range(25_000).select(lit("flat"), "id", lit(3))
    freqs_df = frame(
        spark, [*zipf_rows, ("single", 1, 9)], "name string, item long, freq long"
    ).union(uniform_df)
    fits_df = power_law_fit(freqs_df, ["name"]).withColumn(
        "intercept", exp("intercept")
    )
    assert_rows_equal(
        fits_df,
        [("flat", 25_000, 0, 3), ("single", 1, None, None), ("zipf", 6, 2, 3600)],
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda df: tm.filter_range(df, 2, 1),
        lambda df: tm.filter_range(df, 1, "5"),
        lambda df: tm.top_k(tm.item_frequencies(df), 0),
        lambda df: tm.SeededHashing(0, 8),
        lambda df: tm.SeededHashing(3, 8.5),
        lambda df: tm.SeededHashing(3, 2**31),
        lambda df: tm.AffineHashing((), 8),
    ],
)
def test_rejects_invalid_arguments(short_stream, call):
    with pytest.raises(ValueError):
        call(short_stream)
