"""Test the standard corpus queries on generated tables, including completeness and fold splits."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from tallymesh.llm import queries
from tallymesh.llm.suffix_dedup import find_repeats
from tests.llm.corpora import documents
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.test_recovery import simulate_executor_loss

QUERY_NAMES = (
    "katz_scores",
    "language_predictions",
    "quality_scores",
    "rendezvous_shards",
    "repeated_passages",
    "sentencepiece_round_trip",
    "simhash_near_duplicates",
)


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Return each query's result joined to the input documents and labels, keyed by query name."""
    data_dir = data_root / "sf0.001"
    docs_pdf, labels_pdf = (
        pd.read_parquet(data_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    )

    def run_query(name):
        result_pdf = getattr(queries, name)(
            spark.newSession(), str(data_dir)
        ).toPandas()
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return docs_pdf.merge(labels_pdf, "left").merge(result_pdf)

    with ThreadPoolExecutor() as pool:
        return dict(zip(QUERY_NAMES, pool.map(run_query, QUERY_NAMES)))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [("katz_scores", 5, 1), ("language_predictions", 4, 2), ("quality_scores", 3, 1)],
)
def test_held_out_fold_is_assigned_by_doc_id_hash(results, name, folds, fold):
    expected = [
        zlib.crc32(str(i).encode()) % folds == fold for i in results[name].doc_id
    ]
    assert list(results[name].held_out) == expected


def test_models_generalize_to_held_out_documents(results):
    language_pdf = results["language_predictions"].query("held_out")
    quality_pdf = results["quality_scores"].query("held_out").dropna()
    assert (language_pdf.lang_pred == language_pdf.lang).mean() > 0.97
    assert (quality_pdf.predicted == quality_pdf.quality).mean() > 0.95
    katz_pdf = results["katz_scores"]
    assert set(katz_pdf.train_tokens) == {katz_pdf.query("not held_out").n_tokens.sum()}
    assert (
        katz_pdf.query("held_out").score.sum()
        > katz_pdf.query("held_out").base_score.sum()
    )


def test_fingerprints_checksums_and_sizes_match_source_text(results):
    simhash_pdf = results["simhash_near_duplicates"]
    round_trip_pdf = results["sentencepiece_round_trip"]
    assert list(simhash_pdf.fingerprint) == [
        f"{reference_simhash(text):016x}" for text in simhash_pdf.text
    ]
    assert list(round_trip_pdf.decoded_sha256) == [
        sha256(text.encode()) for text in round_trip_pdf.text
    ]
    shards_pdf = results["rendezvous_shards"]
    assert list(shards_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in shards_pdf.text
    ]
    assert list(shards_pdf["size"]) == [
        len(text.encode()) + 1 for text in shards_pdf.text
    ]


def test_repeated_passages_match_brute_force(results):
    result_pdf = results["repeated_passages"]
    expected = brute_force_dedup(list(zip(result_pdf.doc_id, result_pdf.text)), 400)
    for row, (_, spans, retained_bytes) in zip(
        result_pdf.itertuples(), expected, strict=True
    ):
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(spans),
            len(retained_bytes),
        )
        assert row.kept_sha256 == sha256(retained_bytes)


def test_reports_repeated_passage_of_many_short_words(spark, tmp_path):
    # Synthetic test data.
    words = [f"w{i}" for i in range(51)]
    texts = [" ".join(parts) for parts in (["a", *words], [*words, "b"], words[:50])]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    actual = result_df.select(
        "n_removed", "n_passage_bytes", "has_repeated_passage"
    ).collect()
    assert list(map(tuple, actual)) == [(0, 193, True), (0, 193, True), (0, 0, False)]


def test_result_is_unchanged_after_losing_all_executors(strained):
    result_df = find_repeats(
        documents(strained, [(1, "made up, made up"), (2, "up, made")]), 8
    )
    expected = sorted(result_df.collect())
    simulate_executor_loss(strained)
    assert sorted(result_df.collect()) == expected
