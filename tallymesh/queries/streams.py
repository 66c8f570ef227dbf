"""Streaming jobs, backfilled from the archived arrivals and lines.

Each job stops after its first micro-batch and resumes from its checkpoint.
"""

import math
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.sketch_hashing import SeededHashing
from tallymesh.operators.sketches import estimate_frequencies
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.inputs import (
    ITEM_RANGE,
    NARROW_SKETCH,
    STANDARD_SKETCH,
    backfill,
    line_archive,
    load_shared_hashing,
    unordered_archive,
)
from tallymesh.sources.tables import read_table
from tallymesh.sources.text import parse_item_lines
from tallymesh.streaming.counts import (
    DeduplicatedFrequenciesJob,
    FrequenciesJob,
    ItemCountsJob,
)
from tallymesh.streaming.ingest import ItemIngestJob
from tallymesh.streaming.sketches import (
    CountSketchJob,
    HeavyHittersJob,
    HourlyF2Job,
    RunningF2Job,
)
from tallymesh.streaming.summary import SummaryJob


def _summary_job(spark: SparkSession, path: str, **limits: int) -> SummaryJob:
    return SummaryJob(
        spark, path, *ITEM_RANGE, STANDARD_SKETCH, on_error="quarantine", **limits
    )


def read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a text stream into a typed table exactly once, quarantining malformed lines."""
    job = ItemIngestJob(spark, new_output_path(spark, "items"))
    return backfill(job, line_archive(spark, data_dir)).records()


PARSED_ITEMS_SQL = f"""
SELECT line_id, batch_time, {sql.parse_long("line")} AS item FROM item_lines WHERE item IS NOT NULL"""


def stream_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running item counts per stream, before and after the range filter."""
    job = ItemCountsJob(
        spark, new_output_path(spark, "item-counts"), *ITEM_RANGE, {"port": "int"}
    )
    return backfill(job, unordered_archive(spark, data_dir)).counts()


ITEM_TOTALS_SQL = f"""
SELECT port, count(*) AS total_items, count(*) FILTER ({sql.IN_RANGE}) AS range_items
FROM item_arrivals WHERE item IS NOT NULL GROUP BY port"""


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact running frequencies of in-range items."""
    job = FrequenciesJob(spark, new_output_path(spark, "frequencies"), *ITEM_RANGE)
    return backfill(job, unordered_archive(spark, data_dir)).frequencies()


RANGE_FREQUENCIES_SQL = f"""
SELECT item, count(*) AS freq FROM item_arrivals WHERE {sql.IN_RANGE} GROUP BY item"""


def stream_deduplicated_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact frequencies over an at-least-once stream, deduplicating by ``arrival_id``."""
    job = DeduplicatedFrequenciesJob(
        spark, new_output_path(spark, "deduplicated"), "arrival_id"
    )
    return backfill(job, unordered_archive(spark, data_dir)).frequencies()


DEDUPLICATED_FREQUENCIES_SQL = """
SELECT item, count(DISTINCT arrival_id) AS freq
FROM item_arrivals WHERE item IS NOT NULL GROUP BY item"""


def stream_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running sketch of in-range items using the shared hash coefficients."""
    hashing = load_shared_hashing(spark, data_dir)
    job = CountSketchJob(
        spark, new_output_path(spark, "running-sketch"), *ITEM_RANGE, hashing
    )
    return backfill(job, unordered_archive(spark, data_dir)).sketch().counters()


RANGE_SKETCH_SQL = sql.sketch(f"SELECT item FROM item_arrivals WHERE {sql.IN_RANGE}")


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that make up at least 0.2% of a stream, in one pass with bounded state."""
    state_dir = new_output_path(spark, "heavy-hitters")
    job = HeavyHittersJob(
        spark, state_dir, SeededHashing(depth=7, width=16384), min_share=0.002
    )
    return backfill(job, unordered_archive(spark, data_dir)).heavy_hitters()


def stream_hourly_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and estimated F2 per event-time hour, counting late arrivals separately."""
    job = HourlyF2Job(
        spark, new_output_path(spark, "hourly-f2"), NARROW_SKETCH, timedelta(hours=1)
    )
    return backfill(job, unordered_archive(spark, data_dir)).hours()


def stream_running_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a stream's skew by estimating its second moment after every batch."""
    job = RunningF2Job(
        spark, new_output_path(spark, "running-f2"), *ITEM_RANGE, STANDARD_SKETCH
    )
    lines = line_archive(spark, data_dir)
    return backfill(job, replace(lines, table=parse_item_lines(lines.table))).history()


def consume_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise whole batches up to a threshold of half the line count; return the batch ledger."""
    threshold = read_table(spark, data_dir, "item_lines").count() // 2
    job = _summary_job(spark, new_output_path(spark, "summary"), threshold=threshold)
    return backfill(job, line_archive(spark, data_dir)).ledger()


ADMISSION_LEDGER_SQL = f"""
SELECT batch_time, count(*) AS batch_items, count(*) FILTER ({sql.IN_RANGE}) AS batch_range_items,
    (sum(batch_items) OVER (ORDER BY batch_time))::BIGINT AS total_items,
    (sum(batch_range_items) OVER (ORDER BY batch_time))::BIGINT AS range_items
FROM ({PARSED_ITEMS_SQL}) GROUP BY batch_time
QUALIFY total_items - batch_items < (SELECT count(*) // 2 FROM item_lines)"""


def stream_batch_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shed load by capping each batch at 1% of all lines; report processed and dropped counts."""
    cap = math.ceil(read_table(spark, data_dir, "item_lines").count() / 100)
    job = _summary_job(spark, new_output_path(spark, "capped-summary"), batch_cap=cap)
    return backfill(job, line_archive(spark, data_dir)).frequencies().drop("first_seen")


CAPPED_FREQUENCIES_SQL = f"""
WITH marked AS (
    SELECT item, row_number() OVER (PARTITION BY batch_time ORDER BY line_id)
        <= (SELECT ceil(count(*) / 100) FROM item_lines) AS is_used
    FROM ({PARSED_ITEMS_SQL}) WHERE {sql.IN_RANGE}
)
SELECT item, count(*) FILTER (is_used) AS freq, count(*) FILTER (NOT is_used) AS shed_freq
FROM marked GROUP BY item"""


def stream_summary_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the summary job midway and resume it in a new instance using only the saved state."""
    create_job = partial(
        _summary_job, spark, new_output_path(spark, "restarted-summary")
    )
    lines = line_archive(spark, data_dir)
    create_job().consume(lines.first(1))
    summary = create_job().consume(lines)
    return estimate_frequencies(
        summary.sketch(), summary.frequencies().select("item", "freq")
    )
