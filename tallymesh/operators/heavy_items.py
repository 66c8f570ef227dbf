"""Finding the items that matter with a sketch: hubs, big movers and known heavy items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, lit, when

from tallymesh.arguments import require_positive
from tallymesh.functions.sketch_hashing import Hashing
from tallymesh.operators.frequencies import filter_valid_items
from tallymesh.operators.graph import explode_endpoints, is_valid_edge
from tallymesh.operators.sketches import CountSketch, count_sketch, estimate_frequencies
from tallymesh.plans.ranking import top_k_per_group
from tallymesh.plans.scratch import Sized, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

_SAMPLE_ROWS = 100_000


def sketch_hub_vertices(records: DataFrame, hashing: Hashing, k: int) -> DataFrame:
    """``vertex, hub_rank, est_records``: the ``k`` vertices that the most edge records touch.

    The counts are a sketch's estimates, with repeated records included. Ties go to the smaller
    vertex.
    """
    require_positive(k=k)
    ends = explode_endpoints(records.filter(is_valid_edge()), name="item")
    cells = snapshot(count_sketch(ends, hashing).cells, hits=F.sum("hits"))
    sketch = CountSketch(cells.frame, hashing)
    rows = (cells.stats["hits"] or 0) // hashing.depth

    def leaders(estimates: DataFrame) -> DataFrame:
        order = [desc("est_freq"), asc("item")]
        return top_k_per_group(estimates.distinct(), (), order, k, "hub_rank")

    # No hub ranks behind the k-th vertex of a sample, so only the rows up to that one are shuffled.
    sample = ends.sample(min(1.0, _SAMPLE_ROWS / max(rows, 1)), seed=0).distinct()
    estimates = estimate_frequencies(sketch, ends)
    for last in (
        leaders(estimate_frequencies(sketch, sample))
        .filter(f"hub_rank = {k}")
        .collect()
    ):
        is_tie_ahead = (col("est_freq") == last.est_freq) & (col("item") <= last.item)
        estimates = estimates.filter((col("est_freq") > last.est_freq) | is_tie_ahead)
    hubs = leaders(estimates).select("item", "hub_rank", "est_freq")
    return hubs.toDF("vertex", "hub_rank", "est_records")


def _count_by_period(items: DataFrame, is_later: Column) -> DataFrame:
    """``item, earlier, later``: each item's frequency in both periods, from one scan."""
    return (
        filter_valid_items(items)
        .groupBy("item")
        .agg(count_if(~is_later).alias("earlier"), count_if(is_later).alias("later"))
    )


def sketch_frequency_changes(
    items: DataFrame, is_later: Column, hashing: Hashing, min_share: float
) -> DataFrame:
    """``item, est_change, total_items``: items whose frequency moved by ``min_share`` of all rows.

    ``is_later`` tells the two periods apart. Sketches are linear, so the later period's sketch
    minus the earlier one's is built in a single pass in which earlier rows weigh -1. A second pass
    asks the sketch about each row where it lies, and only the rows of big movers are shuffled.
    """
    signed = items.select(
        "item", when(is_later, 1).when(~is_later, -1).alias("change")
    ).dropna()
    total = signed.count()
    difference = count_sketch(signed, hashing, weight="change")
    return (
        estimate_frequencies(difference, signed.select("item"))
        .filter(F.abs("est_freq") >= min_share * total)
        .distinct()
        .withColumnRenamed("est_freq", "est_change")
        .withColumn("total_items", lit(total).cast("long"))
    )


def history_guided_sketch(
    items: DataFrame, is_live: Column, hashing: Hashing, reserve: int
) -> DataFrame:
    """``item, freq, reserved, est_freq`` for every live item; ``freq`` is there for comparison.

    The ``reserve`` items that were most frequent in the history get exact counters. Only the
    others share the sketch, which spares them the largest collisions. See Hsu, Indyk, Katabi and
    Vakilian, "Learning-Based Frequency Estimation Algorithms", 2019.
    """
    require_positive(reserve=reserve)
    periods = snapshot(_count_by_period(items, is_live)).frame
    predicted = (
        periods.filter(col("earlier") > 0)
        .orderBy(desc("earlier"), "item")
        .limit(reserve)
        .select("item", lit(True).alias("reserved"))
    )
    live = periods.filter(col("later") > 0).select("item", col("later").alias("freq"))
    live = skew_aware_join(
        live, Sized(predicted, reserve), ["item"], "left", HotKeys()
    ).fillna(False)
    shared = count_sketch(live.filter(~col("reserved")), hashing, weight="freq")
    estimate = when(col("reserved"), col("freq")).otherwise(col("est_freq"))
    return estimate_frequencies(shared, live).withColumn("est_freq", estimate)
