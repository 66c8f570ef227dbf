"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tallymesh.llm import embedding_dedup
from tallymesh.llm.embedding_dedup import embedding_components, measure_recall
from tallymesh.llm.quantisation import (
    quantise_int8,
    quantisation_error_bound,
    train_index,
    l2_normalize,
)
from tests.llm.corpora import documents, normalize_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors, labels):
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    while True:
        min_component_ids = np.where(adjacency, component_ids, len(vectors)).min(axis=1)
        if (min_component_ids == component_ids).all():
            return adjacency.sum(axis=1) - 1, component_ids
        component_ids = min_component_ids


def table(spark, vectors, labels):
    return documents(
        spark,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )


def test_probed_lists_and_asymmetric_distances_approximate_exact_results():
    sample = l2_normalize(np.random.default_rng(0).normal(size=(900, 21)))
    index = train_index(sample, 30, 4, 0.93, 0.99, seed=0)
    probed_lists = index.nearest_lists(sample)
    centroid_distances = [
        np.linalg.norm(index.residuals(sample, np.array([n])), axis=1)
        for n in range(36)
    ]
    assert 1 < index.probes < 12
    assert (
        np.argsort(centroid_distances, axis=0)[: index.probes].T == probed_lists
    ).mean() > 0.999

    residuals = index.residuals(sample, probed_lists[:, 0])
    codes, errors = index.encode(residuals)
    approx_distances = np.sqrt(index.asymmetric_distances(codes, residuals).clip(min=0))
    exact_distances = np.linalg.norm(residuals[:, None] - residuals, axis=2)
    assert np.diag(approx_distances) == pytest.approx(errors, abs=1e-3)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3).all()


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1536])
def test_int8_quantisation_error_is_within_bound(dimensions):
    rng = np.random.default_rng(4)
    shape = (200, dimensions)
    vectors = l2_normalize(
        np.vstack([rng.normal(size=shape), rng.standard_cauchy(shape)])
    )
    quantised = quantise_int8(vectors)
    assert (
        np.linalg.norm(l2_normalize(quantised) - vectors, axis=1)
        <= quantisation_error_bound(quantised)
    ).all()


def test_full_vectors_are_shuffled_only_to_lists_with_candidates(spark, monkeypatch):
    original_prefilter = embedding_dedup._promising_visits
    probe_stats = []

    def spy_prefilter(stored, index, *args):
        candidate_probes = original_prefilter(stored, index, *args)
        probe_stats.append((candidate_probes.rows, index.probes))
        return candidate_probes

    monkeypatch.setattr(embedding_dedup, "_promising_visits", spy_prefilter)
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors[:25], 0.99, rng)]
    )
    result_df = embedding_components(
        table(spark, vectors, np.zeros(len(vectors), int)), list_rows=16
    )
    assert result_df.filter("n_links = 1").count() == 50
    ((num_candidate_probes, probes_per_vector),) = probe_stats
    assert probes_per_vector > 3 and num_candidate_probes <= 60


def test_high_recall_just_above_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, cosines, rng)]
    )
    labels = np.arange(3000) % 2
    vectors_df = table(spark, vectors, labels)
    result_df = embedding_components(vectors_df, list_rows=16)
    actual_links = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    expected_links, _ = brute_force_dedup(vectors, labels)
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() / expected_links.sum() > 0.97
    recall_stats = measure_recall(vectors_df, result_df).first()
    assert (recall_stats.true_links, recall_stats.found_links) == (
        expected_links[::20].sum(),
        actual_links[::20].sum(),
    )


def test_dense_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    strained,
):
    rng = np.random.default_rng(2)
    chain = [l2_normalize(rng.normal(size=(1, 32)))]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.96, rng))
    centres = l2_normalize(rng.normal(size=(40, 32)))
    cluster = generate_vectors_at_cosine(
        np.repeat(centres[:1], 150, axis=0), 0.965, rng
    )
    vectors = np.vstack([*chain, centres, cluster, np.repeat(cluster[:1], 100, axis=0)])
    labels = (np.arange(len(vectors)) % 50 == 49).astype(int)
    result = embedding_components(
        table(strained, vectors, labels), recall=1, tile_rows=40
    ).collect()
    expected_links, component_ids = brute_force_dedup(vectors, labels)
    expected = [
        (i, expected_links[i], component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert sorted(map(tuple, result)) == expected


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(100, 48)))
    # Rounding to single precision puts each pair slightly above or below the threshold.
    vectors = (
        np.vstack([base_vectors, generate_vectors_at_cosine(base_vectors, 0.93, rng)])
        .astype(np.float32)
        .astype(np.float64)
    )
    labels = np.zeros(len(vectors), int)
    vectors_df = table(spark, vectors, labels)
    float32_df = vectors_df.withColumn(
        "embedding", vectors_df.embedding.cast("array<float>")
    )
    result = embedding_components(float32_df, recall=1).orderBy("vec_id").collect()
    expected_links, _ = brute_force_dedup(l2_normalize(vectors), labels)
    assert 0 < expected_links.sum() < len(expected_links)
    assert [row.n_links for row in result] == expected_links.tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1e300, 1e299], 1),
        (2, [1e-300, 0.0], 1),
    ]
    expected_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    result = embedding_components(documents(spark, rows, VECTOR_SCHEMA)).collect()
    assert normalize_rows(result) == normalize_rows(
        expected_singletons + expected_duplicates
    )


def test_handles_empty_and_single_row_input(spark):
    assert embedding_components(documents(spark, [], VECTOR_SCHEMA)).count() == 0
    for vector in (None, [3.0]):
        result = embedding_components(
            documents(spark, [(5, vector, 1)], VECTOR_SCHEMA)
        ).collect()
        assert normalize_rows(result) == [(5, 0, 5, True)]
