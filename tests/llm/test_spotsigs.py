"""Tests for spot signatures against a brute-force, all-pairs comparison of word tuple sets."""

import random
from itertools import combinations

import pytest

from tallymesh.llm import spotsigs
from tallymesh.llm.spotsigs import (
    STOP_WORDS,
    SpotSigsConfig,
    fingerprint_documents,
    signature_similarity,
    spot_components,
    spot_signatures,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows


def reference_signatures(text):
    words = [word.decode() for word in (text or "").lower().encode().split()]
    chains = [
        (word, *[w for w in words[i + 1 :] if w not in STOP_WORDS][:3])
        for i, word in enumerate(words)
        if word in STOP_WORDS
    ]
    shingles = {tuple(words[i : i + 4]) for i in range(len(words))}
    return set(chains) if len(chains) >= 8 else set(), shingles


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def reference_similarity(left, right):
    chains, shingles = zip(left, right)
    return jaccard(*(chains if all(chains) else shingles))


def generate_article(rng, num_words):
    return [
        (
            rng.choice(["the", "of", "a"])
            if rng.random() < 0.3
            else f"w{rng.randrange(30)}"
        )
        for _ in range(num_words)
    ]


def compute_similarities(spark, pairs, spotting=SpotSigsConfig(), at_least=0.0):
    signatures = (spot_signatures(column, spotting) for column in "ab")
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            signature_similarity(*signatures, at_least)
        ).collect()
    ]


def collect_components(spark, rows, threshold, **options):
    result = spot_components(documents(spark, rows), threshold, **options)
    return normalize_rows(result.select("doc_id", "component_id").collect())


def brute_force_components(rows, threshold):
    signatures = [reference_signatures(text) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            b not in groups[a]
            and reference_similarity(signatures[a], signatures[b]) >= threshold
        ):
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    ids = [{rows[row][0] for row in group} - {None} for group in groups]
    return normalize_rows(
        (row[0], min(member_ids, default=None)) for row, member_ids in zip(rows, ids)
    )


def test_chain_similarity_matches_known_values(spark):
    config = SpotSigsConfig({"a", "the"}, chain=2, distance=2, min_spots=1)
    pairs = [
        (
            "The one two the three four, five six",
            "home menu: the x two the x four x six",
        ),
        ("the one two three four a five six", "the one two three four a five seven"),
        ("!!", "??"),
        (None, " "),
    ]
    assert compute_similarities(spark, pairs, config) == pytest.approx([1, 1 / 3, 0, 1])


def test_similarity_matches_reference_and_prunes_by_size(spark):
    rng = random.Random(1)
    words = generate_article(rng, 400)
    pairs = [
        (" ".join(words), " ".join(words[:prefix_len] + generate_article(rng, 20)))
        for prefix_len in range(0, 400, 50)
    ]
    exact = [reference_similarity(*map(reference_signatures, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs) == pytest.approx(exact)
    pruned = compute_similarities(spark, pairs, at_least=0.6)
    assert pruned[1] == 0 < exact[1]
    assert all(
        actual == pytest.approx(expected)
        for actual, expected in zip(pruned, exact)
        if expected >= 0.6
    )


@pytest.mark.parametrize("floor", [0.5, 0.8])
def test_components_match_brute_force(strained, floor):
    rng = random.Random(2)
    rows, shared = [], generate_article(rng, 60)
    for num_variants in (1, 3, 8, 40):
        words = generate_article(rng, 120) + shared
        for _ in range(num_variants):
            pos = rng.randrange(len(words))
            words = (
                words[:pos]
                + generate_article(rng, rng.randrange(40))
                + words[pos + rng.randrange(40) :]
            )
            rows += [(len(rows), " ".join(words))] * rng.randint(1, 2)
    rows += EDGE_CASE_ROWS
    assert collect_components(
        strained, rows, floor, tile_rows=3
    ) == brute_force_components(rows, floor)


def test_pair_falls_back_to_shingles_when_either_text_is_below_min_spots(spark):
    seven_spots = " ".join("the" if n % 20 == 10 else f"w{n}" for n in range(144))
    eight_spots = f"{seven_spots} the"
    many_spots = seven_spots + "".join(f" of x{n}" for n in range(12))
    assert compute_similarities(
        spark, [(seven_spots, eight_spots), (many_spots, seven_spots)]
    ) == pytest.approx([141 / 148, 141 / 171])
    rows = [
        (1, seven_spots),
        (2, eight_spots),
        (3, many_spots),
        (4, f"menu {eight_spots}"),
        (5, seven_spots.replace("w", "v")),
    ]
    assert collect_components(spark, rows, 0.8) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 5),
    ]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = " ".join(f"shared{n}" for n in range(100))
    # Vary the fraction of unique words so similarities span the threshold and many pairs just miss it.
    rows = [
        (
            doc_id,
            " ".join([*(f"own{doc_id}x{n}" for n in range(8 + doc_id % 17)), passage]),
        )
        for doc_id in range(340)
    ]
    pair_counts = []
    original_verified = spotsigs._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(spotsigs, "_verified", verified_spy)
    expected = brute_force_components(rows, 0.8)
    assert 100 < len({component for _, component in expected}) < 200
    assert collect_components(spark, rows, 0.8) == expected
    assert sum(pair_counts) < len(rows)


def test_small_overlapping_sets_have_no_false_negatives_at_threshold(spark):
    rng = random.Random(4)
    config = SpotSigsConfig({"the"}, chain=1, min_spots=1)
    word_sets = [set(rng.sample(range(14), rng.randint(3, 10))) for _ in range(250)]
    rows = [
        (doc_id, " ".join(f"the w{n}" for n in words))
        for doc_id, words in enumerate(word_sets)
    ]
    component_ids = list(range(len(word_sets)))
    for a, b in combinations(range(len(word_sets)), 2):
        if jaccard(word_sets[a], word_sets[b]) >= 0.75:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    assert 50 < len(set(component_ids)) < 200
    assert collect_components(spark, rows, 0.75, spotting=config) == normalize_rows(
        enumerate(component_ids)
    )


def test_fingerprints_uniquely_identify_full_text(spark):
    long_text = " ".join(generate_article(random.Random(3), 300_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} the very end"),
    ]
    fingerprints = {}
    for row in fingerprint_documents(documents(spark, rows)).collect():
        assert (
            fingerprints.setdefault((row.text or "").strip(), row.fingerprint)
            == row.fingerprint
        )
    assert len(set(fingerprints.values())) == len(fingerprints)
    assert {len(value) for value in fingerprints.values()} == {32}


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert spot_components(documents(spark, [])).collect() == []
