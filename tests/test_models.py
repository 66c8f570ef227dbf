"""The spam and link classifiers, evaluated on holdout labels."""

import statistics

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from tallymesh import vertex_clustering
from tallymesh.models.classifier import (
    Classifier,
    ClassifierMetrics,
    read_model_metrics,
)
from tallymesh.models.links import score_proposed_links
from tallymesh.models.spam import score_spam_vertices, spam_features
from tallymesh.queries.inputs import HOLDOUT_START
from tallymesh.sources.tables import read_table
from tests import samples
from tests.helpers import frame, rows


@pytest.fixture
def table(spark, data_root):
    return lambda name: read_table(spark, str(data_root / "sf0.01"), name)


def scores(scored_df):
    return {row[0]: row[-1] for row in rows(scored_df)}


def area_under_roc(scores_by_key, labels):
    positives, negatives = (
        [scores_by_key[key] for key, label in labels if label is target]
        for target in (True, False)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def flip_holdout_labels(labels_df, label_col, date_col):
    return labels_df.withColumn(
        label_col, col(label_col) != (col(date_col) >= HOLDOUT_START)
    )


def test_spam_model(spark, table, tmp_path):
    edges_df = table("graph_edges")
    labels_df = table("vertex_labels")
    model_path = str(tmp_path / "model")
    spam_scores = scores(
        score_spam_vertices(edges_df, labels_df, HOLDOUT_START, model_path)
    )
    holdout_labels = rows(
        labels_df.filter(col("reviewed_on") >= HOLDOUT_START).drop("reviewed_on")
    )
    auc = area_under_roc(spam_scores, holdout_labels)
    assert auc >= 0.8
    assert read_model_metrics(spark, model_path).area_under_roc == pytest.approx(auc)

    loaded_model = Classifier.load(spark, model_path, spam_features())
    loaded_scores = scores(loaded_model.score(vertex_clustering(edges_df), "score"))
    assert loaded_scores == {vertex: spam_scores[vertex] for vertex in loaded_scores}

    flipped_df = flip_holdout_labels(labels_df, "is_spam", "reviewed_on")
    rescored_df = score_spam_vertices(
        edges_df, flipped_df, HOLDOUT_START, str(tmp_path / "again")
    )
    assert scores(rescored_df) == spam_scores


def test_link_model(spark, table, tmp_path):
    edges_df = table("graph_edges")
    pairs_df = table("candidate_pairs")
    model_path = str(tmp_path / "model")
    link_scores = scores(
        score_proposed_links(edges_df, pairs_df, HOLDOUT_START, model_path)
    )
    holdout_df = pairs_df.filter(
        (col("proposed_on") >= HOLDOUT_START) & (col("src") != col("dst"))
    )
    auc = area_under_roc(link_scores, rows(holdout_df.select("pair_id", "linked")))
    assert auc >= 0.75
    assert read_model_metrics(spark, model_path).area_under_roc == pytest.approx(auc)

    swapped_df = pairs_df.withColumns({"src": col("dst"), "dst": col("src")})
    flipped_df = flip_holdout_labels(swapped_df, "linked", "proposed_on")
    rescored_df = score_proposed_links(
        edges_df, flipped_df, HOLDOUT_START, str(tmp_path / "again")
    )
    assert scores(rescored_df) == link_scores


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    edges_df = frame(spark, samples.clique(range(3)))
    labels_df = frame(spark, [], "vertex_labels")
    spam_scores = scores(
        score_spam_vertices(edges_df, labels_df, HOLDOUT_START, str(tmp_path))
    )
    assert spam_scores == {0: 0.5, 1: 0.5, 2: 0.5}
    assert read_model_metrics(spark, str(tmp_path)) == ClassifierMetrics(0, 0, None)


def test_training_uses_only_input_rows_and_does_not_break_mllib(spark):
    vertex_clustering(frame(spark, samples.clique(range(3))))
    training_df = spark.range(3000).selectExpr(
        "double(id) AS x", "id % 7 * 500 < id AS is_high"
    )
    classifier = Classifier.train(training_df, {"x": col("x")}, "is_high")
    vectors_df = training_df.select(
        array_to_vector(array("x")).alias("features"), expr("double(is_high) AS label")
    )
    mllib_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors_df)
    assert classifier.weights["intercept"] == pytest.approx(
        mllib_model.intercept, abs=1e-6
    )
    assert len(mllib_model.transform(vectors_df).collect()) == 3000
    expected_auc = area_under_roc({x: x for x in range(3000)}, rows(training_df))
    assert classifier.evaluate(training_df, "is_high").area_under_roc == pytest.approx(
        expected_auc, abs=1e-12
    )
