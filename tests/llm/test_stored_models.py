"""Tests that classifiers make the same predictions after a save/load round trip."""

import random

import pytest

from tallymesh.llm.language import (
    fit_language_model,
    load_language_model,
    save_language_model,
)
from tallymesh.llm.quality import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)

PROBE_TEXTS = [b"abba cab", b"zyx xyzzy", b"cab zyx", b"", b"42"]


@pytest.fixture(params=[40, 0], ids=["labelled", "empty"])
def docs(spark, request):
    """Synthetic documents in two alphabets; the alphabet sets the language and quality labels."""
    rng, rows = random.Random(1), []
    for doc_id in range(request.param):
        alphabet = ("abc", "xyz")[doc_id % 2]
        text = " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(30))
        rows.append((doc_id, text, alphabet, doc_id % 2))
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )


def test_quality_model_round_trip(spark, docs, tmp_path):
    model = fit_quality_model(docs, docs, steps=20)
    save_quality_model(spark, model, f"{tmp_path}/model")
    assert load_quality_model(spark, f"{tmp_path}/model").scores(
        PROBE_TEXTS
    ) == model.scores(PROBE_TEXTS)


def test_language_model_round_trip(spark, docs, tmp_path):
    model = fit_language_model(docs)
    save_language_model(spark, model, f"{tmp_path}/model")
    loaded = load_language_model(spark, f"{tmp_path}/model")
    assert loaded.predict(PROBE_TEXTS) == model.predict(PROBE_TEXTS)
    assert loaded.threshold == model.threshold
