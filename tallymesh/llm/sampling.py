"""Size-limited stratified sampling for classifier training."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, octet_length

from tallymesh.arguments import require_positive
from tallymesh.llm.frames import hash_uniform
from tallymesh.llm.texts import utf8
from tallymesh.plans.scratch import snapshot, temporary_snapshots
from tallymesh.plans.skew import skew_aware_join

# Documents larger than this fraction of the sample's byte budget are excluded.
_MAX_BUDGET_FRACTION = 1 / 16


@dataclass(frozen=True)
class Example:
    """An untruncated labelled text, weighted by how many same-label documents it represents."""

    text: bytes
    label: Any
    weight: float


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[Example]:
    """Collect a class-balanced sample of at most ``max_rows`` texts and ``max_bytes`` in total.

    The order is determined by ``seed``. ``labels`` must have ``doc_id`` and ``label`` columns. Rows
    with a null id, label or text are dropped, and an id with multiple labels gets the smallest.
    """
    require_positive(max_rows=max_rows, max_bytes=max_bytes)
    with temporary_snapshots():
        deduped_labels = (
            labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
        )
        matched_labels = snapshot(
            deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        ).frame
        label_counts = snapshot(matched_labels.groupBy("label").count())
        quota = max_rows / max(label_counts.rows, 1)
        sort_key = hash_uniform(lit(seed), "doc_id") * col("count")
        ranked = skew_aware_join(matched_labels, label_counts, ["label"]).withColumn(
            "turn", sort_key
        )
        sampled_labels = broadcast(
            ranked.filter(col("turn") < quota).orderBy("turn").limit(max_rows)
        )

        eligible_docs = docs.filter(
            octet_length("text") <= max_bytes * _MAX_BUDGET_FRACTION
        )
        sampled_docs = eligible_docs.select("doc_id", utf8("text").alias("bytes")).join(
            sampled_labels, "doc_id"
        )
        cumulative_window = Window.orderBy("turn", "bytes").rowsBetween(
            Window.unboundedPreceding, 0
        )
        rows = (
            sampled_docs.orderBy("turn", "bytes")
            .limit(max_rows)
            .withColumn("so_far", F.sum(length("bytes")).over(cumulative_window))
            .filter(col("so_far") <= max_bytes)
            .collect()
        )
    return [
        Example(bytes(row.bytes), row.label, max(row["count"] / quota, 1))
        for row in rows
    ]
