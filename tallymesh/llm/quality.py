"""A multiple-instance quality classifier trained on document-level labels.

Features are extracted for each passage (``passages``), then pooled and scored by a gated attention
network (``attention``). A single bad passage can therefore determine the score of a long document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymesh.arguments import require_positive
from tallymesh.llm.arrays import sequence_lengths, slices
from tallymesh.llm.attention import ForwardPass, Parameters, sigmoid, train
from tallymesh.llm.passages import passage_features
from tallymesh.llm.sampling import labelled_sample
from tallymesh.llm.texts import SMALL_CHUNK_BYTES, map_texts
from tallymesh.llm.weights import read_weights, write_weights

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier.

    Attributes:
        base_rate: The fraction of high-quality documents, used as the fallback score.
        centre: The mean passage feature vector from training, used to centre the features.
        parameters: The network parameters, or None if the sample had fewer than two classes.
    """

    base_rate: float
    centre: np.ndarray | None = None
    parameters: Parameters | None = None

    def scores(self, texts: list[bytes]) -> pa.Array:
        """Return the probability that each text is high quality."""
        scores = np.full(len(texts), self.base_rate)
        non_blank_indices = [i for i, text in enumerate(texts) if text.strip()]
        if self.parameters and non_blank_indices:
            bags = [
                bag - self.centre
                for bag in passage_features([texts[i] for i in non_blank_indices])
            ]
            scores[non_blank_indices] = sigmoid(
                ForwardPass(self.parameters, bags).logits
            )
        return pa.array(scores)

    def attention(self, text: str) -> np.ndarray:
        """Return the per-passage attention weights that explain a non-blank text's score."""
        (bag,) = passage_features([text.encode()])
        return ForwardPass(self.parameters, [bag - self.centre]).attention


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 24 << 20,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``text`` using 0/1 ``quality`` labels joined on ``doc_id``.

    Rows with a null id, text or label are skipped, ids with conflicting labels are treated as 0,
    and other columns are ignored. With only one class, the model always predicts that class; with
    no examples, it always scores 0.5.

    Args:
        max_rows: The maximum number of documents to sample, split evenly between the classes.
        max_bytes: The maximum total size of the sampled text.
        steps: The number of gradient steps.
    """
    require_positive(steps=steps)
    int_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = labelled_sample(
        docs, int_labels.filter("label IN (0, 1)"), max_rows, max_bytes, seed
    )
    examples = [example for example in sample if example.text.strip()]
    class_weights = {example.label: example.weight for example in examples}
    if len(class_weights) < 2:
        return QualityModel(float(next(iter(class_weights), 0.5)))

    targets = np.array([example.label for example in examples])
    texts = [example.text for example in examples]
    chunks = slices(sequence_lengths(texts), SMALL_CHUNK_BYTES)
    bags = [bag for chunk in chunks for bag in passage_features(texts[chunk])]
    feature_mean = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
    parameters = train([bag - feature_mean for bag in bags], targets, steps, seed)
    # Correct for the class prior: the sample is balanced, but the corpus is not.
    parameters["output_bias"] += np.log(class_weights[1] / class_weights[0])
    base_rate = np.average(targets, weights=[example.weight for example in examples])
    return QualityModel(float(base_rate), feature_mean, parameters)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new directory so that later batches can be scored consistently."""
    network_weights = (
        {"centre": model.centre, **model.parameters} if model.parameters else {}
    )
    write_weights(spark, {"base_rate": model.base_rate, **network_weights}, path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model saved by ``save_quality_model``."""
    weights = read_weights(spark, path)
    base_rate = float(weights.pop("base_rate"))
    feature_mean = weights.pop("centre", None)
    return QualityModel(base_rate, feature_mean, weights or None)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is high quality, or the base rate if null or blank."""
    return map_texts(text, model.scores, "double", SMALL_CHUNK_BYTES)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the ``quality_score`` of ``text``) and ``predicted`` (1 if score >= 0.5).

    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are replaced; all others pass through unchanged.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
