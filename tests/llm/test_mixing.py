"""Test token budget allocation against hand-computed values, and sampling to fill the budgets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallymesh.llm.mixing import Level, Mixture, leaf_budgets, mix_sources
from tests.llm.corpora import documents, normalize_rows, generate_text

SCHEMA = "doc_id long, text string, lang string, source string"
MIXTURE_LEVELS = [Level("domain", {"a": 3, "b": 1}), Level("lang"), Level("source")]


def collect_budgets(spark, leaf_sizes, levels=MIXTURE_LEVELS, **mixture_kwargs):
    sizes_df = spark.createDataFrame(
        [(list(k), n) for k, n in leaf_sizes.items()], "leaf array<string>, tokens long"
    )
    rows = leaf_budgets(sizes_df, Mixture(levels, **mixture_kwargs)).frame.collect()
    return {"".join(row.leaf): row.budget for row in rows}


def test_unfilled_budget_is_redistributed_to_siblings_before_ancestors(spark):
    full_sizes = {"ae1": 9000, "ae2": 9000, "af1": 9000, "be1": 9000}
    assert collect_budgets(spark, full_sizes, tokens=800) == {
        "ae1": 150,
        "ae2": 150,
        "af1": 300,
        "be1": 200,
    }
    reduced_sizes = full_sizes | {"ae1": 50}
    assert collect_budgets(spark, reduced_sizes, tokens=800) == {
        "ae1": 50,
        "ae2": 250,
        "af1": 300,
        "be1": 200,
    }
    reduced_sizes |= {"ae2": 70}
    assert collect_budgets(spark, reduced_sizes, tokens=800) == {
        "ae1": 50,
        "ae2": 70,
        "af1": 480,
        "be1": 200,
    }
    reduced_sizes |= {"af1": 80}
    assert collect_budgets(spark, reduced_sizes, tokens=800) == {
        "ae1": 50,
        "ae2": 70,
        "af1": 80,
        "be1": 600,
    }
    assert collect_budgets(spark, reduced_sizes, tokens=10**9, max_epochs=1.5) == {
        k: n * 1.5 for k, n in reduced_sizes.items()
    }


def test_budgets_apply_branch_weights_size_exponent_exclusion_and_rounding(spark):
    levels = [
        Level("lang", {"x": 0}),
        Level("source", {("e", "1"): 4}, size_exponent=0.5),
    ]
    leaf_sizes = {"e1": 10_000, "e2": 10_000, "f1": 10_000, "f2": 40_000, "x1": 10_000}
    assert collect_budgets(spark, leaf_sizes, levels, tokens=2001) == {
        "e1": 801,
        "e2": 200,
        "f1": 333,
        "f2": 667,
    }


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(any_session):
    rng = random.Random(1)
    sources = ["hot"] * 200 + ["small"] * 20 + [None] * 60
    rows = [
        (i, generate_text(rng, rng.randrange(1, 40)), "en", s)
        for i, s in enumerate(sources)
    ]
    docs_df = documents(any_session, rows, SCHEMA)
    mixture = Mixture([Level("lang"), Level("source")], max_epochs=3, seed=7)
    result = mix_sources(docs_df, mixture).collect()

    sort_keys = docs_df.select(
        "doc_id", *(xxhash64(lit(7), lit(e).cast("long"), "doc_id") for e in range(3))
    )
    sort_keys = {row[0]: row[1:] for row in sort_keys.collect()}
    budgets = {row.source: row.leaf_budget for row in result}
    expected = []
    for source, remaining_tokens in budgets.items():
        doc_sizes = [
            (i, len(text.split()))
            for i, text, _, doc_source in rows
            if doc_source == source
        ]
        for epoch, _, doc_id, num_tokens in sorted(
            (e, sort_keys[i][e], i, n) for e in range(3) for i, n in doc_sizes
        ):
            if remaining_tokens > 0:
                expected.append((doc_id, epoch, num_tokens))
                remaining_tokens -= num_tokens
    assert sorted((row.doc_id, row.epoch, row.n_tokens) for row in result) == sorted(
        expected
    )
    assert sum(budgets.values()) == sum(len(text.split()) for _, text, _, _ in rows)
    epochs_by_source = defaultdict(set)
    for row in result:
        epochs_by_source[row.source].add(row.epoch)
    assert epochs_by_source == {"hot": {0}, None: {0, 1}, "small": {0, 1, 2}}
    assert {row.draw for row in result} == {"extra"}


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, None, "en", "s"), (2, " ", "en", "s"), (None, "a b", None, None)]
    rows += [(3, "twice", "en", "s")] * 2 + [(4, "long " * 100_000, "de", "s")]
    mixture = Mixture([Level("lang"), Level("source")])
    mixed_df = mix_sources(documents(spark, rows, SCHEMA), mixture).select(
        "doc_id", "n_tokens"
    )
    assert normalize_rows(mixed_df.collect()) == [
        (3, 1),
        (3, 1),
        (4, 100_000),
        (None, 2),
    ]
    assert mix_sources(documents(spark, [], SCHEMA), mixture).count() == 0


def test_uses_explicit_token_counts_and_rejects_invalid_config(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id % 2) AS source")
    mixture = Mixture([Level("source", {"0": 4})], tokens=500)
    assert Counter(
        row.source for row in mix_sources(docs_df, mixture, lit(10)).collect()
    ) == {"0": 40, "1": 10}
    with pytest.raises(ValueError, match="weights"):
        Level("source", {"a": -1})
    with pytest.raises(ValueError, match="level"):
        Mixture([])
