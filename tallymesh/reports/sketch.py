"""Jobs that read a text stream of integers and write a Count Sketch accuracy report."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from tallymesh.arguments import require_choice, require_positive
from tallymesh.functions.hashing import DEFAULT_SEED
from tallymesh.functions.sketch_hashing import SeededHashing
from tallymesh.operators.accuracy import (
    report_columns,
    sketch_accuracy,
    top_k_estimates,
)
from tallymesh.plans.limits import Limits
from tallymesh.reports.output import require_no_report, write_report
from tallymesh.sources.archives import Archive
from tallymesh.sources.streams import SOCKET_PREFIX, read_line_stream
from tallymesh.sources.tables import LINE_ORDER, SCHEMAS
from tallymesh.streaming.summary import SummaryJob

# Number of items to read, trigger interval for live sources, and maximum size of the top-k list.
DEFAULT_THRESHOLD = 10_000_000
BATCH_INTERVAL = "1 second"
MAX_LISTED_ITEMS = 20

SOURCE_FORMATS = ("text", "archive")

# Each file counts as a separate batch. Reading several per trigger only reduces fixed overhead.
FILES_PER_TRIGGER = 32


def _open_archive(spark: SparkSession, path: str, threshold: int) -> Archive:
    """Open an archive with slices capped at ``threshold``, so most of a large one is never read."""
    lines = spark.read.schema(SCHEMAS["item_lines"]).parquet(path)
    return Archive(lines, LINE_ORDER, min(threshold, Limits.of(lines).batch_rows))


def _measures(job: SummaryJob, left: int, right: int, k: int) -> DataFrame:
    freqs, sketch = job.frequencies(), job.sketch()
    top_k = top_k_estimates(freqs, sketch, k)
    columns = report_columns(left, right)
    extra_aggs = []
    if k <= MAX_LISTED_ITEMS:
        ranked = sort_array(
            collect_list(struct("item_rank", "item", "freq", "est_freq"))
        )
        extra_aggs.append(top_k.agg(ranked.alias("top_items")))
        columns.append("top_items")
    metrics = sketch_accuracy(freqs, sketch, top_k, *extra_aggs)
    return metrics.withColumn("total_items", lit(job.total_items).cast("long")).select(
        *columns
    )


def stream_sketch_report(
    spark: SparkSession,
    depth: int,
    width: int,
    left: int,
    right: int,
    k: int,
    source: str,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    on_error: str = "fail",
    seed: int = DEFAULT_SEED,
    source_format: str = "text",
    follow: bool = False,
    files_per_trigger: int = FILES_PER_TRIGGER,
    timeout: float | None = None,
) -> DataFrame:
    """Summarise ``source`` up to the threshold, then write and return a one-row report.

    The report contains the parameters, the item counts, the exact and estimated F2 of the items in
    ``[left, right]``, and the mean relative error of their true top ``k``. If ``k`` is at most
    ``MAX_LISTED_ITEMS``, ``top_items`` lists the top ``k`` items with their estimates.

    Args:
        source: ``socket://host:port``, or a path.
        output: Directory for ``report`` and ``state``. If the source is a path, an interrupted run
            resumes from ``state``.
        source_format: ``"text"`` for a socket or text files (one batch per file), or
            ``"archive"`` for a Parquet table of recorded batches (``line_id, batch_time, line``).
        on_error: How to handle non-integer lines: ``"fail"`` or ``"quarantine"``.
        follow: Poll for new text files every second instead of stopping after the existing ones.
        files_per_trigger: Maximum number of text files per trigger. Does not affect the result.
        timeout: Stop reading and report after this many seconds, even if below the threshold.
    """
    require_positive(k=k, threshold=threshold)
    require_choice(SOURCE_FORMATS, source_format=source_format)
    if follow and source_format == "archive":
        raise ValueError("an archive is complete, so it cannot be followed")
    hashing = SeededHashing(depth, width, seed)
    job = SummaryJob(
        spark, f"{output}/state", left, right, hashing, threshold, on_error=on_error
    )
    require_no_report(spark, output)

    if source_format == "archive":
        job.consume(_open_archive(spark, source, threshold), timeout=timeout)
    else:
        lines = read_line_stream(spark, source, files_per_trigger)
        is_live = follow or source.startswith(SOCKET_PREFIX)
        job.consume(lines, BATCH_INTERVAL if is_live else None, timeout)

    parameters = dict(
        source=source, depth=depth, width=width, left=left, right=right, k=k
    )
    parameters.update(threshold=threshold, seed=seed)
    header_columns = [lit(value).alias(name) for name, value in parameters.items()]
    return write_report(
        _measures(job, left, right, k).select(*header_columns, "*"), output
    )


def socket_sketch_report(
    spark: SparkSession,
    depth: int,
    width: int,
    left: int,
    right: int,
    k: int,
    host: str,
    port: int,
    output: str,
    **options: Any,
) -> DataFrame:
    """Run ``stream_sketch_report`` on a live socket, in one-second batches up to the threshold."""
    source = f"{SOCKET_PREFIX}{host}:{port}"
    return stream_sketch_report(
        spark, depth, width, left, right, k, source, output, **options
    )
