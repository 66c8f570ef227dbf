"""Sample a corpus to match hierarchical target weights, e.g. by domain, language and source.

A token budget is allocated top-down. Each node splits its budget among its children by weight. A
child's shortfall is redistributed to its siblings, and only moves to the parent's siblings once all
children are at capacity. Each leaf then takes documents in order from successive epochs until its
budget is met, where an epoch is a seeded permutation of its documents.

The tree is stored as a DataFrame, so it scales to millions of leaves. No task has to process an
entire leaf.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    element_at,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tallymesh.llm.frames import (
    running_totals,
    snapshot_with_shuffle_cleanup,
    unwrap,
    wrap,
)
from tallymesh.llm.texts import word_count
from tallymesh.plans.scratch import Snapshot, snapshot, temporary_snapshots
from tallymesh.plans.skew import skew_aware_join


@dataclass(frozen=True)
class Level:
    """One level of the mixture hierarchy.

    Attributes:
        column: Column holding each document's node name at this level.
        weights: Relative weights among siblings, keyed by name or, to target a single branch, by
            the tuple of names from the root. A weight of 0 excludes the node.
        default: Weight for unlisted names and nulls.
        size_exponent: Weights are multiplied by the node's token count raised to this power:
            1 preserves natural proportions, and values below 1 flatten the distribution.
    """

    column: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return the configured weight of the node at ``path``, an array of names from the root."""
        weight = lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            is_branch = isinstance(key, tuple)
            matches = (
                path == lit(list(key)) if is_branch else element_at(path, -1) == key
            )
            weight = when(matches, float(self.weights[key])).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus.

    Attributes:
        tokens: Total token budget. Defaults to ``fraction`` times the corpus token count.
        max_epochs: Maximum number of passes over a leaf, even if the budget is left unmet.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    fraction: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = (self.tokens or 0, self.fraction, self.max_epochs)
        if not self.levels or not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError("a mixture needs a level, and finite amounts of 0 or more")


def _allocate_budgets(children_df: DataFrame) -> DataFrame:
    """Split each parent's ``allowance`` into child budgets by ``weight``, capped at ``capacity``.

    Uses water-filling: children saturate in order of capacity / weight. Each child gives a candidate
    tokens-per-weight rate by assuming all earlier children are saturated, and the actual rate is
    the maximum of these. Returns ``node, tokens, budget``.
    """
    siblings = Window.partitionBy("parent")
    fill_order = [F.col("capacity") / F.col("weight"), F.col("node")]
    saturated_capacity = F.sum("capacity").over(siblings.orderBy(*fill_order)) - F.col(
        "capacity"
    )
    active_weight = F.sum("weight").over(
        siblings.orderBy(*(col.desc() for col in fill_order))
    )
    share = least("capacity", F.col("weight") * F.max("rate").over(siblings))
    # Distribute the tokens lost to rounding down using the largest remainder method.
    by_remainder = siblings.orderBy(F.col("whole") - F.col("share"), "node")
    unallocated = F.col("allowance") - F.sum("whole").over(siblings)
    extra = (row_number().over(by_remainder) <= unallocated).cast("long")
    return (
        children_df.withColumn(
            "rate", (F.col("allowance") - saturated_capacity) / active_weight
        )
        .withColumn("share", share)
        .withColumn("whole", floor("share"))
        .select(
            "node", "tokens", least("capacity", F.col("whole") + extra).alias("budget")
        )
    )


def leaf_budgets(leaf_sizes_df: DataFrame, mixture: Mixture) -> Snapshot:
    """Return ``leaf, tokens, budget`` for each non-empty leaf not excluded by a zero weight.

    The input has columns ``leaf, tokens``, where ``leaf`` is an array of names from the root.
    """
    leaves = snapshot(leaf_sizes_df.filter("tokens > 0"), tokens=F.sum("tokens"))
    paths = [F.slice("leaf", 1, depth + 1) for depth in range(len(mixture.levels))]
    level_paths = list(zip(mixture.levels, paths, strict=True))
    is_included = reduce(
        and_, (level.weight_of(path) > 0 for level, path in level_paths)
    )
    capacity = F.sum(floor(F.col("tokens") * mixture.max_epochs)).alias("capacity")
    default_budget = int((leaves.stats["tokens"] or 0) * mixture.fraction)
    total_budget = default_budget if mixture.tokens is None else mixture.tokens

    budgets_df = None
    for level, path in level_paths:
        nodes = leaves.frame.filter(is_included).groupBy(path.alias("node"))
        children_df = nodes.agg(F.sum("tokens").alias("tokens"), capacity).withColumns(
            {
                "parent": F.slice("node", 1, size("node") - 1),
                "weight": level.weight_of(F.col("node"))
                * F.pow("tokens", level.size_exponent),
            }
        )
        if budgets_df is None:
            allowances_df = children_df.withColumn("allowance", lit(total_budget))
        else:
            allowances_df = children_df.join(
                budgets_df.selectExpr("node parent", "budget allowance"), "parent"
            )
        budgets_df = _allocate_budgets(allowances_df)
    return snapshot(budgets_df.withColumnRenamed("node", "leaf"))


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return a row per sampled document and epoch, with ``epoch``, ``n_tokens`` and ``leaf_budget``.

    Documents are never truncated, so a leaf may exceed its budget by less than one document.
    Sampling depends on the seed and ``doc_id``, not on partitioning or row order.

    A null name forms its own node. Documents with no tokens, such as null or empty texts, are never
    sampled. Rows in a leaf with the same ``doc_id`` (including null) are counted separately but
    sampled together. Empty input gives empty output. The three output columns are overwritten if
    present; all others pass through.

    Args:
        tokens: Token count of each document. Defaults to the word count of the full ``text``.
    """
    leaf_path = array(
        *(coalesce(level.column).cast("string") for level in mixture.levels)
    )
    token_count = word_count("text") if tokens is None else tokens.cast("long")
    wrapped_df = wrap(docs, doc_id=F.col("doc_id"), leaf=leaf_path, size=token_count)
    sort_key = xxhash64(lit(mixture.seed), "epochs", "doc_id")

    with temporary_snapshots() as scope:
        sizes_df = snapshot(wrapped_df.drop("row")).frame.filter("size > 0")
        budgets = leaf_budgets(
            sizes_df.groupBy("leaf").agg(F.sum("size").alias("tokens")), mixture
        )
        plans = budgets.select(
            "leaf", "budget", "budget div tokens epochs", "budget % tokens rest"
        )
        last_epoch_df = (
            skew_aware_join(sizes_df, plans, ["leaf"])
            .filter("rest > 0")
            .withColumn("draw", sort_key)
        )
        in_budget_df = running_totals(
            last_epoch_df, ["leaf"], "draw", F.col("size")
        ).filter("before < rest")
        max_keys_df = in_budget_df.groupBy("leaf").agg(F.max("draw").alias("last_draw"))
        cutoffs = scope.keep(
            snapshot_with_shuffle_cleanup(
                plans.frame.join(max_keys_df, "leaf", "left").filter("budget > 0")
            )
        )

    num_epochs = F.col("epochs") + when(sort_key <= F.col("last_draw"), 1).otherwise(0)
    epochs = when(
        (num_epochs > 0) & (F.col("size") > 0),
        sequence(lit(0), (num_epochs - 1).cast("int")),
    )
    sampled_df = skew_aware_join(wrapped_df, cutoffs, ["leaf"]).withColumn(
        "epoch", explode(epochs)
    )
    return unwrap(
        sampled_df,
        epoch=F.col("epoch"),
        n_tokens=F.col("size"),
        leaf_budget=F.col("budget"),
    )
