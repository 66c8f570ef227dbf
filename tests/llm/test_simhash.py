"""Test SimHash clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tallymesh.llm import golay
from tallymesh.llm.simhash import lsh_keys, simhash_components
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows, max_distance):
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = []
    for fingerprint in set(fingerprints):
        matching_clusters = [
            c
            for c in clusters
            if any((fingerprint ^ other).bit_count() <= max_distance for other in c)
        ]
        clusters = [c for c in clusters if c not in matching_clusters] + [
            {fingerprint}.union(*matching_clusters)
        ]
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        cluster = next(c for c in clusters if fingerprint in c)
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in cluster and i is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_near_duplicates():
    rng = random.Random(5)
    rows = []
    for num_copies in (1, 2, 5, 60):
        words = generate_text(rng, 400).split()
        for _ in range(num_copies):
            edited_words = list(words)
            for _ in range(rng.randrange(5)):
                edited_words[rng.randrange(len(words))] = "edit"
            rows.append((len(rows), " ".join(edited_words)))
    return rows


def test_golay_indices_match_codewords_within_hamming_distance_four():
    basis = [0b110001110101 << shift for shift in range(12)]
    codewords = np.zeros(1, np.int64)
    for row in basis:
        codewords = np.concatenate([codewords, codewords ^ row])
    words = np.random.default_rng(0).integers(1 << 23, size=500)
    for word, indices in zip(words, golay.nearby_indices(words)):
        assert set(indices) == set(
            codewords[np.bitwise_count(codewords ^ word) <= 4] >> 11
        )
        assert len(set(indices)) in (1, 6)


@pytest.mark.parametrize(("max_distance", "chance_meetings"), [(2, 0), (4, 0.002)])
def test_fingerprints_within_max_distance_share_lsh_key(max_distance, chance_meetings):
    rng = np.random.default_rng(1)
    flip_masks = np.array(golay.bit_flip_masks(64, 2), np.uint64).view(np.int64)
    flip_masks = np.tile(flip_masks, 3)
    if max_distance == 4:
        flip_masks ^= rng.permutation(flip_masks)
    fingerprints = rng.integers(-(2**63), 2**63, size=len(flip_masks))
    original_keys, flipped_keys = (
        lsh_keys(batch, max_distance).to_pylist()
        for batch in (fingerprints, fingerprints ^ flip_masks)
    )
    assert all(set(a) & set(b) for a, b in zip(original_keys, flipped_keys))
    assert (
        np.mean(
            [bool(set(a) & set(b)) for a, b in zip(original_keys, original_keys[1:])]
        )
        <= chance_meetings
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_key"),
    [(2, 16), (2, 1), (2, 1000), (0, 16), (1, 2), (3, 4)],
)
def test_components_match_brute_force(spark, max_distance, crowded_key):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    result = simhash_components(
        documents(spark, rows), 3, max_distance, crowded_key
    ).collect()
    unsigned_rows = [
        (i, fingerprint % 2**64, component) for i, fingerprint, component in result
    ]
    assert normalize_rows(unsigned_rows) == normalize_rows(
        brute_force_clusters(rows, max_distance)
    )


def test_handles_many_duplicates_and_long_text_without_broadcasts(strained):
    rows = make_near_duplicates() + [
        (100 + i, "the same text again") for i in range(80)
    ]
    rows.append((999, generate_text(random.Random(6), 40_000)))
    result = simhash_components(documents(strained, rows)).collect()
    unsigned_rows = [
        (i, fingerprint % 2**64, component) for i, fingerprint, component in result
    ]
    assert normalize_rows(unsigned_rows) == normalize_rows(
        brute_force_clusters(rows, 2)
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        simhash_components(documents(spark, []), max_distance=5)
