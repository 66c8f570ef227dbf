"""Queries that compare sketch estimates with the exact frequencies of stored arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators import accuracy
from tallymesh.operators.frequencies import item_frequencies
from tallymesh.operators.sketches import count_sketch
from tallymesh.plans.scratch import snapshot
from tallymesh.queries import sql
from tallymesh.queries.inputs import (
    ARRIVAL_ORDER,
    ITEM_RANGE,
    STANDARD_SKETCH,
    load_shared_hashing,
)
from tallymesh.sources.tables import read_table


def _materialize_frequencies(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize exact frequencies so that sketching and ranking share one scan."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return snapshot(item_frequencies(arrivals_df, by, ARRIVAL_ORDER)).frame


def _top_items_sql(k: int, keys: str = "") -> str:
    return f"SELECT * FROM ({sql.ranked_items(keys)}) WHERE item_rank <= {k}"


def top_k_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's exact top 20 items with estimates from that stream's sketch."""
    freqs_df = _materialize_frequencies(spark, data_dir, ["port"])
    sketch = count_sketch(
        freqs_df, load_shared_hashing(spark, data_dir), ["port"], "freq"
    )
    return accuracy.top_k_estimates(freqs_df, sketch, k=20).drop("item_rank")


TOP_ITEM_ESTIMATES_SQL = f"""
SELECT port, item, freq, est_freq
FROM ({sql.estimates(_top_items_sql(20, "port,"), "FROM item_arrivals", "port,")})"""


def top_k_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sketch's mean relative error over the top k items, for increasing k."""
    freqs_df = _materialize_frequencies(spark, data_dir)
    sketch = count_sketch(freqs_df, load_shared_hashing(spark, data_dir), weight="freq")
    return accuracy.top_k_error(freqs_df, sketch, ks=(10, 20, 100, 1000))


TOP_ITEM_ERRORS_SQL = f"""
SELECT k, count(item) AS top_items, avg(abs(est_freq - freq) / freq) AS avg_rel_error
FROM (SELECT unnest([10, 20, 100, 1000]) AS k)
LEFT JOIN ({sql.estimates(_top_items_sql(1000), "FROM item_arrivals")}) ON item_rank <= k
GROUP BY k"""


def sketch_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the sketch's width from 64 until its top-20 error is at most 1%."""
    hashing = load_shared_hashing(spark, data_dir, width=64)
    freqs_df = _materialize_frequencies(spark, data_dir)
    return accuracy.sketch_width_search(
        freqs_df, hashing, k=20, target=0.01, max_width=65536
    )


_ESTIMATES_BY_WIDTH = sql.estimates(
    wanted=f"FROM widths, ({_top_items_sql(20)})",
    items="SELECT sketch_width, item FROM widths, item_arrivals",
    keys="sketch_width,",
    width="sketch_width",
)

WIDTH_SEARCH_SQL = f"""
WITH widths AS (SELECT (64 << unnest(range(11)))::INT AS sketch_width),
errors AS (
    SELECT sketch_width, avg(abs(est_freq - freq) / freq) AS avg_rel_error
    FROM ({_ESTIMATES_BY_WIDTH}) GROUP BY sketch_width
)
SELECT *, avg_rel_error <= 0.01 AS target_met FROM errors
WHERE sketch_width <= ALL (SELECT sketch_width FROM errors WHERE avg_rel_error <= 0.01)"""


def sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, exact and estimated F2, and the top-20 error over all stored arrivals."""
    return accuracy.sketch_report(
        _materialize_frequencies(spark, data_dir), STANDARD_SKETCH, *ITEM_RANGE, k=20
    )


def sketch_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sketch report for each row of the settings table and flag invalid settings."""
    freqs_df = _materialize_frequencies(spark, data_dir, ["port"])
    settings_df = read_table(spark, data_dir, "sketch_settings")
    return accuracy.sketch_settings_report(freqs_df, settings_df, stream="port")
