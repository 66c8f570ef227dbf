"""Test Katz backoff against an in-memory reference model."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallymesh.llm import packed
from tallymesh.llm.katz import fit_katz, good_turing_discounts, load_katz, score_katz
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def ngrams(text, order):
    padded = ["begin"] * (order - 1) + tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def build_reference_model(texts, order, cutoff=5):
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
        discounts[n - 1] = good_turing_discounts(Counter(counts.values()), cutoff)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def probability(context, word):
        observed_counts = counts_by_context[context]
        if context and not observed_counts:
            return probability(context[1:], word)
        discounted_counts = {
            w: c * discounts[len(context)][min(c, cutoff + 1)]
            for w, c in observed_counts.items()
        }
        total = sum(observed_counts.values()) + (discounted_counts == observed_counts)
        if word in observed_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        unseen_mass = 1 - sum(probability(context[1:], w) for w in observed_counts)
        return backoff_mass / unseen_mass * probability(context[1:], word)

    return probability


def generate_corpus(seed, num_docs):
    rng = random.Random(seed)
    return [(i, generate_text(rng, rng.randrange(60), 3000)) for i in range(num_docs)]


def test_good_turing_discounts_match_hand_computed_values():
    # 100 n-grams seen once, 30 twice and 10 three times: the discounts are (r*/r - 0.3) / 0.7.
    discounts = good_turing_discounts([0, 100, 30, 10], 2)
    assert discounts == pytest.approx([1, 3 / 7, 2 / 7, 1])
    assert (1 - discounts[1]) * 100 + (1 - discounts[2]) * 60 == pytest.approx(100)
    assert good_turing_discounts([0, 0, 4, 9], 2) == [1, 1, 1, 1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, order):
    train_rows = (
        generate_corpus(1, 120) + EDGE_CASE_ROWS + [(700, "Always Together " * 40)]
    )
    rows = (
        train_rows
        + generate_corpus(2, 30)
        + [(701, "always apart"), (702, "w1 w2 " * 30_000)]
    )
    model = fit_katz(
        documents(spark, train_rows), order, block_bytes=3000, bucket_tokens=500
    )
    result = score_katz(documents(spark, rows), model, block_bytes=4000).collect()

    probability = build_reference_model([text for _, text in train_rows], order)
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokens(text)
            ),
            sum(
                math.log10(probability(ngram[:-1], ngram[-1]))
                for ngram in ngrams(text, order)
            ),
        )
        for doc_id, text in rows
    ]
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    sorted_results = (
        sorted(records, key=lambda r: (repr(r[:3]), r[3]))
        for records in (result, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:5] == pytest.approx(expected_row[3:], rel=1e-9)


def test_conditional_probabilities_sum_to_one(spark):
    train_rows = generate_corpus(3, 100)
    model = fit_katz(documents(spark, train_rows))
    vocab = sorted({word for _, text in train_rows for word in text.split()})
    texts = [
        "w1",
        *(f"w1 {word}" for word in [*vocab, "new"]),
        *(f"new {word}" for word in vocab),
    ]
    rows = list(enumerate([*texts, "new", "new new"]))
    text_probs = {
        rows[r.doc_id][1]: 10**r.score
        for r in score_katz(documents(spark, rows), model).collect()
    }

    # The model backs off to unigrams after an unknown word, so we can solve for P(end | word).
    probability = build_reference_model([text for _, text in train_rows], 2)
    oov_start_prob = probability(("begin",), b"new")
    end_probs = {
        w: text_probs[f"new {w}"] / oov_start_prob / probability((), w.encode())
        for w in [*vocab, "new"]
    }
    prefix_prob = text_probs["w1"] + sum(
        text_probs[f"w1 {word}"] / end_probs[word] for word in end_probs
    )
    assert prefix_prob / probability(("begin",), b"w1") == pytest.approx(1, abs=1e-9)


def test_saved_model_round_trips_and_scores_held_out_texts(spark, tmp_path):
    docs_df = documents(spark, generate_corpus(4, 20))
    model = fit_katz(docs_df, path=str(tmp_path / "model"), bucket_tokens=2)
    assert load_katz(spark, model.path) == model
    assert {path.name for path in (tmp_path / "model/counts").iterdir()} == {
        "order=1",
        "order=2",
    }
    held_out_rows = score_katz(
        documents(spark, generate_corpus(5, 20)), model
    ).collect()
    assert all(-math.inf < row.score < 0 for row in held_out_rows)


def test_small_model_is_replicated_for_large_corpus(spark, monkeypatch):
    train_rows = generate_corpus(6, 10)
    rows = generate_corpus(7, 300)
    model = fit_katz(documents(spark, train_rows))
    original_look_up = packed.look_up
    replica_counts = []
    monkeypatch.setattr(
        packed,
        "look_up",
        lambda *args: replica_counts.append(args[4]) or original_look_up(*args),
    )
    scored_df = score_katz(
        documents(spark, rows), model, block_bytes=500, bucket_tokens=500
    )

    probability = build_reference_model([text for _, text in train_rows], 2)
    expected = {
        doc_id: sum(
            math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams(text, 2)
        )
        for doc_id, text in rows
    }
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    assert model.buckets == 1 and min(replica_counts) > 10


def test_handles_empty_input(spark):
    model = fit_katz(documents(spark, []))
    assert score_katz(documents(spark, []), model).count() == 0
    assert tuple(score_katz(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )
