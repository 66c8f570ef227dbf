"""Queries that build Count Sketches from stored tables and compute estimates from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymesh.operators import heavy_items, moments, ranges, sketches
from tallymesh.operators.frequencies import filter_range, item_frequencies
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.inputs import (
    ITEM_RANGE,
    NARROW_SKETCH,
    SECOND_WEEK_START,
    STANDARD_SKETCH,
    WIDE_SKETCH,
    read_dated_arrivals,
    load_shared_hashing,
    write_and_reload,
)
from tallymesh.sources.tables import read_table
from tallymesh.storage.sketch_archive import load_sketches, save_sketches

_PORT_AND_DAY = ("port", "received_on")


def _save_and_reload(sketch: sketches.CountSketch, label: str) -> sketches.CountSketch:
    """Save and reload sketches so that downstream steps do not rescan the source items."""
    spark = sketch.cells.sparkSession
    path = new_output_path(spark, label)
    save_sketches(sketch, path)
    return load_sketches(spark, path)


def sketch_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed bucket updates for each distinct item using the shared hash coefficients."""
    freqs = item_frequencies(read_table(spark, data_dir, "item_arrivals"))
    updates = sketches.sketch_updates(freqs, load_shared_hashing(spark, data_dir))
    return updates.withColumn("delta", col("sign") * col("freq")).drop("freq")


SKETCH_UPDATES_SQL = f"""
SELECT item, row_id, bucket, sign, sign * freq AS delta FROM ({sql.sketch_cells(sql.ranked_items())})"""


def count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sketch of all arrivals and save it with its hash parameters and item count."""
    arrivals = read_table(spark, data_dir, "item_arrivals")
    sketch = sketches.count_sketch(arrivals, load_shared_hashing(spark, data_dir))
    return _save_and_reload(sketch, "sketch").counters()


COUNT_SKETCH_SQL = sql.sketch("SELECT item FROM item_arrivals")


def merge_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one sketch per stream and day, then merge the saved sketches by stream."""
    arrivals = read_dated_arrivals(spark, data_dir)
    daily = sketches.count_sketch(
        arrivals, load_shared_hashing(spark, data_dir), _PORT_AND_DAY
    )
    return _save_and_reload(daily, "daily-sketches").rollup("port").counters()


SKETCH_PER_PORT_SQL = sql.sketch("SELECT port, item FROM item_arrivals", "port,")


def estimate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of every integer in the range, including unseen values."""
    range_items = filter_range(
        read_table(spark, data_dir, "item_arrivals"), *ITEM_RANGE
    )
    sketch = sketches.count_sketch(range_items, load_shared_hashing(spark, data_dir))
    return sketches.estimate_range(sketch, *ITEM_RANGE)


RANGE_ESTIMATES_SQL = sql.estimates(
    wanted="SELECT unnest(generate_series({}, {})) AS item".format(*ITEM_RANGE),
    items=f"SELECT item FROM item_arrivals WHERE {sql.IN_RANGE}",
)


def probe_frequency_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each item in ``item_probes`` using only a sketch."""
    sketch = sketches.count_sketch(
        read_table(spark, data_dir, "item_arrivals"), STANDARD_SKETCH
    )
    return sketches.estimate_frequencies(
        sketch, read_table(spark, data_dir, "item_probes")
    )


def estimate_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's normalised second moment from a fixed-size sketch."""
    arrivals = read_table(spark, data_dir, "item_arrivals")
    return moments.estimate_f2(
        sketches.count_sketch(arrivals, STANDARD_SKETCH, ["port"])
    )


def trailing_week_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's F2 over a 7-day sliding window using only saved daily sketches."""
    daily = sketches.count_sketch(
        read_dated_arrivals(spark, data_dir), STANDARD_SKETCH, _PORT_AND_DAY
    )
    return moments.trailing_f2(
        _save_and_reload(daily, "daily-sketches"), "received_on", days=7
    )


def sketch_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join cardinality of each pair of streams, with ``item`` as the join key."""
    arrivals = read_table(spark, data_dir, "item_arrivals")
    return moments.estimate_join_sizes(
        sketches.count_sketch(arrivals, STANDARD_SKETCH, ["port"])
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key skew in ``lineitem`` using exact and estimated second moments."""
    keys = ["l_orderkey", "l_partkey", "l_suppkey"]
    return moments.key_skew_profile(
        read_table(spark, data_dir, "lineitem"), keys, STANDARD_SKETCH
    )


def sketch_frequency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose week-over-week frequency change reaches 0.1% of all arrivals."""
    arrivals = read_table(spark, data_dir, "item_arrivals")
    is_later = col("received_at") >= lit(SECOND_WEEK_START)
    return heavy_items.sketch_frequency_changes(
        arrivals, is_later, WIDE_SKETCH, min_share=0.001
    )


def history_guided_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count later arrivals of the first week's top 1000 items exactly, and sketch the rest."""
    arrivals = read_table(spark, data_dir, "item_arrivals")
    is_live = col("received_at") >= lit(SECOND_WEEK_START)
    return heavy_items.history_guided_sketch(
        arrivals, is_live, NARROW_SKETCH, reserve=1000
    )


def sketch_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most frequent vertices in a raw edge table using a sketch of its endpoints."""
    records = read_table(spark, data_dir, "graph_edges")
    return heavy_items.sketch_hub_vertices(records, WIDE_SKETCH, k=20)


def sketch_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save compact per-stream summaries and use them to estimate each setting's range count."""
    summaries = ranges.range_summaries(
        read_table(spark, data_dir, "item_arrivals"), ["port"]
    )
    requests = read_table(spark, data_dir, "sketch_settings")
    saved_summaries = write_and_reload(summaries, "range-summaries")
    estimates = ranges.estimate_range_counts(saved_summaries, requests, ["port"])
    return estimates.select("setting_id", "total_items", "est_range_items")
