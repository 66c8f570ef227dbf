"""Queries for item counts, frequencies and top-k items over stored arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators import distinct, frequencies, moments
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.inputs import ARRIVAL_ORDER, ITEM_RANGE, read_dated_arrivals
from tallymesh.sources.archives import split_loads_by_time
from tallymesh.sources.tables import read_table
from tallymesh.storage.frequency_table import FrequencyTable


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter arrivals to the items within ``ITEM_RANGE``."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals").drop("sent_at")
    return frequencies.filter_range(arrivals_df, *ITEM_RANGE)


ARRIVALS_IN_RANGE_SQL = f"""
SELECT arrival_id, port, item, received_at FROM item_arrivals WHERE {sql.IN_RANGE}"""


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, in-range and distinct in-range items per stream."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return frequencies.item_counts(arrivals_df, *ITEM_RANGE, by=["port"])


ITEM_COUNTS_SQL = f"""
SELECT port, count(*) AS total_items,
    count(*) FILTER ({sql.IN_RANGE}) AS range_items,
    count(DISTINCT item) FILTER ({sql.IN_RANGE}) AS distinct_items,
    49901::BIGINT AS domain_size
FROM item_arrivals WHERE item IS NOT NULL GROUP BY port"""


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's exact frequency and first-seen timestamp."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return frequencies.item_frequencies(arrivals_df, arrival=["received_at"])


ITEM_FREQUENCIES_SQL = """
SELECT item, count(*) AS freq, min(received_at) AS first_seen
FROM item_arrivals WHERE item IS NOT NULL GROUP BY item"""


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most frequent items and their share of all arrivals."""
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    return frequencies.top_k_shares(arrivals_df, k=100, arrival=ARRIVAL_ORDER)


TOP_ITEMS_SQL = f"""
SELECT item, item_rank, freq, freq / (SELECT count(item) FROM item_arrivals) AS item_share
FROM ({sql.ranked_items()}) WHERE item_rank <= 100"""


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stream's 10 most frequent items for every day."""
    group_cols = ["port", "received_on"]
    freqs_df = frequencies.item_frequencies(
        read_dated_arrivals(spark, data_dir), group_cols, ARRIVAL_ORDER
    )
    return frequencies.top_k(freqs_df, 10, group_cols).select(
        *group_cols, "item", "item_rank", "freq"
    )


_DATED_ARRIVALS = (
    f"(SELECT *, {sql.utc_date('received_at')} AS received_on FROM item_arrivals)"
)

DAILY_TOP_ITEMS_SQL = f"""
SELECT port, received_on, item, item_rank, freq
FROM ({sql.ranked_items("port, received_on,", _DATED_ARRIVALS)}) WHERE item_rank <= 10"""


def exact_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stream's skew by its exact normalised second frequency moment."""
    freqs_df = frequencies.item_frequencies(
        read_table(spark, data_dir, "item_arrivals"), ["port"]
    )
    return moments.exact_f2(freqs_df, ["port"])


EXACT_F2_SQL = f"""
SELECT port, sum(freq)::BIGINT AS total_items,
    sum(freq::HUGEINT * freq)::DECIMAL(38, 0) AS sum_squares,
    sum(freq::HUGEINT * freq) / (sum(freq) * sum(freq)) AS f2
FROM ({sql.ranked_items("port,")}) GROUP BY port"""


def frequency_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each stream's frequencies. A larger exponent allows a smaller sketch."""
    freqs_df = frequencies.item_frequencies(
        read_table(spark, data_dir, "item_arrivals"), ["port"]
    )
    return frequencies.power_law_fit(freqs_df, ["port"])


POWER_LAW_FIT_SQL = f"""
SELECT port, count(*) AS distinct_items,
    CASE WHEN count(*) > 1 THEN 0 - regr_slope(ln(freq), ln(item_rank)) END AS exponent,
    CASE WHEN count(*) > 1 THEN regr_intercept(ln(freq), ln(item_rank)) END AS intercept
FROM ({sql.ranked_items("port,")}) GROUP BY port"""


def frequency_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert arrivals into a stored frequency table in batches of whole days."""
    table = FrequencyTable(
        spark, new_output_path(spark, "frequency-table"), {"port": "int"}
    )
    arrivals_df = read_table(spark, data_dir, "item_arrivals")
    for batch_name, batch_df in split_loads_by_time(
        arrivals_df, "received_at", unit=timedelta(days=1)
    ).items():
        table.upsert(batch_name, batch_df, "received_at")
    return table.read()


FREQUENCY_TABLE_SQL = """
SELECT port, item, count(*) AS freq, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM item_arrivals WHERE item IS NOT NULL GROUP BY port, item"""


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct item counts per stream."""
    return distinct.approx_distinct_items(
        read_dated_arrivals(spark, data_dir), "received_on", ["port"]
    )
