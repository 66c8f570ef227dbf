"""Train, evaluate and save logistic regression models on numeric features."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, exp, lit

from tallymesh.plans.scratch import snapshot
from tallymesh.storage import files

# Round weights for reproducible scores: their last digits depend on task completion order.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class ClassifierMetrics:
    """Metrics on held-out labels. ``area_under_roc`` is ``None`` unless both classes occur."""

    positives: int
    negatives: int
    area_under_roc: float | None


def _assemble_features(features: Mapping[str, Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model: named feature expressions, their weights and an intercept."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]

    @classmethod
    def train(
        cls, examples: DataFrame, features: Mapping[str, Column], label: str
    ) -> "Classifier":
        """Fit a model on the rows whose boolean ``label`` is not null.

        If either class is missing, all weights are zero and every score is 0.5.
        """
        labelled = examples.filter(col(label).isNotNull()).select(
            _assemble_features(features).alias("features"),
            col(label).cast("double").alias("label"),
        )
        names = [*features, "intercept"]
        if labelled.select("label").distinct().count() < 2:
            return cls(features, dict.fromkeys(names, 0.0))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
        weights = zip(
            names,
            [*model.coefficients.toArray().tolist(), model.intercept],
            strict=True,
        )
        return cls(
            features, {name: round(value, _WEIGHT_DECIMALS) for name, value in weights}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Mapping[str, Column]
    ) -> "Classifier":
        """Load a saved model for scoring. ``features`` must match those used in training."""
        return cls(
            features,
            json.loads(files.read_text(spark, f"{path}/model.json"))["weights"],
        )

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability, using a column expression instead of ML vectors."""
        inputs = {**self.features, "intercept": lit(1)}
        margin = sum(
            weight * inputs[key].cast("double") for key, weight in self.weights.items()
        )
        return rows.withColumn(output_col, 1 / (1 + exp(-margin)))

    def evaluate(self, examples: DataFrame, label: str) -> ClassifierMetrics:
        """Evaluate the model on the rows whose ``label`` is not null."""
        labelled = examples.filter(col(label).isNotNull())
        positives, negatives = labelled.agg(
            count_if(label), count_if(~col(label))
        ).first()
        if not (positives and negatives):
            return ClassifierMetrics(positives, negatives, None)
        scored = self.score(labelled, "score").withColumn(
            "label", col(label).cast("double")
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(scored)
        return ClassifierMetrics(positives, negatives, auc)

    def save(self, spark: SparkSession, path: str, metrics: ClassifierMetrics) -> None:
        """Write the weights and held-out metrics to a new ``model.json`` under ``path``."""
        model = {"weights": self.weights, "held_out": asdict(metrics)}
        files.write_text_atomically(
            spark, f"{path}/model.json", json.dumps(model, indent=2)
        )


def train_and_score(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: str,
    is_held_out: Column,
    score: str,
    path: str,
) -> DataFrame:
    """Train a model, evaluate it on held-out rows, save it under ``path`` and score every row."""
    examples = snapshot(examples).frame
    classifier = Classifier.train(examples.filter(~is_held_out), features, label)
    metrics = classifier.evaluate(examples.filter(is_held_out), label)
    classifier.save(examples.sparkSession, path, metrics)
    return classifier.score(examples, score)


def read_model_metrics(spark: SparkSession, path: str) -> ClassifierMetrics:
    """Read the held-out metrics saved with the model under ``path``."""
    return ClassifierMetrics(
        **json.loads(files.read_text(spark, f"{path}/model.json"))["held_out"]
    )
