"""Test language and quality classifier accuracy on held-out texts. All text is synthetic."""

import random

import numpy as np
import pytest

from tallymesh.llm import attention
from tallymesh.llm.language import fit_language_model, identify_language, subwords
from tallymesh.llm.passages import NUM_FEATURES, passage_features
from tallymesh.llm.quality import fit_quality_model, score_quality
from tallymesh.llm.sampling import labelled_sample
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

SYLLABLES = {
    "aa": "ka lo mi ta ne ri".split(),
    "bb": "ka sch ü ber ne ung".split(),
    "cc": "eau lo que é ta on".split(),
}
LABEL_SCHEMA = "doc_id long, quality int"
LANGUAGE_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 30
    rows = [
        (i, generate_language_text(rng, language, 60), language)
        for i, language in enumerate(languages)
    ]
    rows += [
        (500, None, "aa"),
        (501, "123", "bb"),
        (502, "no label", None),
        (None, "no id", "zz"),
    ]
    return fit_language_model(documents(spark, rows, LANGUAGE_SCHEMA))


def test_labelled_sample_respects_limits_and_balances_classes(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels_df = spark.range(4000).selectExpr("id AS doc_id", "id % 10 = 0 AS label")
    sample = labelled_sample(docs_df, labels_df, 200, 10**6, seed=0)
    assert 160 < len(sample) <= 200
    assert np.mean([example.label for example in sample]) == pytest.approx(0.5, abs=0.1)
    assert {example.label: example.weight for example in sample} == {True: 3, False: 27}
    assert len(labelled_sample(docs_df, labels_df, 200, 5000, seed=0)) == 50


def test_long_text_subwords_match_per_word_subwords():
    def get_sorted_buckets(text):
        return np.sort(np.concatenate(list(subwords(text))))

    assert len(get_sorted_buckets("Abc")) == 3 + 4 + 3 + 2
    assert (
        get_sorted_buckets("abc, 12 ABC " * 9000)
        == np.repeat(get_sorted_buckets("abc"), 18_000)
    ).all()


def test_identifies_language_of_held_out_texts(spark, language_model):
    rng = random.Random(2)
    rows = [
        (i, generate_language_text(rng, lang, 25), lang)
        for i, lang in enumerate(list(SYLLABLES) * 50)
    ]
    rows.append(
        (
            999,
            generate_language_text(rng, "aa", 2000)
            + " "
            + generate_language_text(rng, "bb", 60_000),
            "bb",
        )
    )
    result = identify_language(
        documents(spark, rows, LANGUAGE_SCHEMA), language_model
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.accepted and row.score > 0.9 for row in result
    )


def test_scores_are_calibrated_and_low_confidence_texts_are_rejected(
    spark, language_model
):
    rng = random.Random(3)
    rows = [
        (0, generate_language_text(rng, lang, rng.randint(1, 3)), lang)
        for lang in list(SYLLABLES) * 400
    ]
    result = identify_language(
        documents(spark, rows, LANGUAGE_SCHEMA), language_model
    ).collect()
    correct = np.array([row.lang_pred == row.lang for row in result])
    accepted = np.array([row.accepted for row in result])
    assert np.mean([row.score for row in result]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert correct[accepted].mean() > correct.mean() > correct[~accepted].mean()
    unknown_lang_row = identify_language(
        documents(spark, [(1, "жы щю " * 9)]), language_model
    ).first()
    assert unknown_lang_row.lang_pred in SYLLABLES and not unknown_lang_row.accepted


def test_identify_language_handles_edge_cases_and_empty_input(spark, language_model):
    rows = [*EDGE_CASE_ROWS, (5, "12 ... ² _")]
    result = identify_language(documents(spark, rows), language_model).collect()
    assert len(result) == len(rows)
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {
        5,
        900,
        901,
        902,
    }
    assert all(0 <= row.score <= 1 and row.key == "extra" for row in result)
    assert identify_language(documents(spark, []), language_model).collect() == []
    empty_model = fit_language_model(documents(spark, [], LANGUAGE_SCHEMA))
    prediction = identify_language(
        documents(spark, [(1, "words")]), empty_model
    ).first()
    assert (prediction.lang_pred, prediction.accepted) == ("und", False)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    parameters = attention.init_parameters(5, rng)
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 7)]
    labels = np.array([0, 1, 0])

    def compute_loss(perturbed_parameters):
        logits = attention.ForwardPass(perturbed_parameters, bags).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        attention.ForwardPass(parameters, bags).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(parameters | {name: parameters[name] + delta})
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-5
        )


def test_passage_features_cover_all_passages_and_are_independent_of_batching():
    texts = [b"word " * 6400 + b"!", b" \nword word", b"word Two word\n"]
    features, *other_bags = passage_features(texts)
    assert all(
        (bag == passage_features([text])[0]).all()
        for bag, text in zip(other_bags, texts[1:])
    )
    assert features.shape == (101, NUM_FEATURES)
    assert (features[:, -1] ** 2).sum() * 64 == pytest.approx(6401)


def generate_quality_text(rng, is_good, num_passages):
    """Return a synthetic text and the index of a passage that is corrupted unless `is_good`."""
    passages = [generate_text(rng, 64) for _ in range(num_passages)]
    corrupted_index = rng.randrange(num_passages)
    if not is_good:
        passages[corrupted_index] = (
            passages[corrupted_index].upper().replace(" ", "!! ")
        )
    return " ".join(passages), corrupted_index


def test_single_corrupted_passage_determines_prediction_and_gets_highest_attention(
    spark,
):
    rng = random.Random(5)
    rows = [
        (i, generate_quality_text(rng, i % 4, rng.randint(1, 12))[0])
        for i in range(400)
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    label_rows = [(i, int(i % 4 > 0)) for i in range(300)] + [
        (0, 1),
        (None, 0),
        (301, None),
        (900, 0),
    ]
    model = fit_quality_model(docs_df, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    result = score_quality(docs_df, model).collect()
    held_out_rows = [row for row in result if row.doc_id in range(300, 400)]
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in held_out_rows)
    assert len(result) == 400 + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.score for row in result if row.doc_id in (900, 901, 902)} == {0.75}

    text, corrupted_index = generate_quality_text(rng, False, 40)
    assert model.attention(text).argmax() == corrupted_index
    corrupted_score, long_text_score = model.scores(
        [text.encode(), generate_text(rng, 200_000).encode()]
    ).to_pylist()
    assert corrupted_score < 0.5 < long_text_score


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(docs_df, spark.createDataFrame(marks, LABEL_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {score}
    assert score_quality(documents(spark, []), model).collect() == []
