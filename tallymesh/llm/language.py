"""Language identification using averaged subword embeddings and a linear softmax classifier.

Character n-grams are hashed into an embedding table, and the mean embedding is classified. See
Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017. The model is trained on full
texts and short excerpts, and its confidence is calibrated on a held-out set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymesh.arguments import require_positive
from tallymesh.llm.arrays import mix64
from tallymesh.llm.frames import unwrap, wrap
from tallymesh.llm.sampling import Example, labelled_sample
from tallymesh.llm.texts import map_texts
from tallymesh.llm.weights import read_weights, write_weights

UNDETERMINED = "und"

_BUCKET_BITS = 16
_DIMENSIONS = 16
_MAX_NGRAM_LENGTH = 4
_SLICE_CHARACTERS = 1 << 15

_LEARNING_RATE = 0.5
_EXCERPT_CHARACTERS = (8, 20, 50, 150)
_CALIBRATION_EVERY = 5
_MIN_THRESHOLD = 0.5


def subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, one text slice at a time.

    A word is a lowercased run of letters with a boundary marker at each end.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _SLICE_CHARACTERS):
        chunk = padded[start : start + _SLICE_CHARACTERS + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        symbols = (code_points * is_letter).astype(np.uint64) + np.uint64(1)
        hashes = mix64(symbols)
        is_subword = is_letter
        ngram_hashes = []
        for size in range(1, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes.append(
                hashes[:_SLICE_CHARACTERS][is_subword[:_SLICE_CHARACTERS]]
            )
            hashes = mix64(hashes[:-1] + symbols[size:])
            if size == 1:
                is_subword = is_letter[:-1] | is_letter[1:]
            else:
                is_subword = is_subword[:-1] & is_letter[size - 1 : -1]
        yield (np.concatenate(ngram_hashes) >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        sharpness: Calibrated logit scale (inverse temperature) for long texts.
        half_evidence: Subword count at which the logit scale is half of ``sharpness``.
        threshold: Minimum confidence required to accept a prediction.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    threshold: float = _MIN_THRESHOLD

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text."""
        sums = np.zeros((len(texts), _DIMENSIONS))
        counts = np.zeros((len(texts), 1))
        for row, text in enumerate(texts):
            for buckets in subwords(text):
                embedded = self.embeddings.take(buckets, axis=0)
                sums[row] += np.ones(len(buckets), np.float32) @ embedded
                counts[row] += len(buckets)
        return sums / counts.clip(min=1) @ self.output, counts

    def calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits * self.sharpness * counts / (counts + self.half_evidence)
        )

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return the predicted ``language`` and its ``score`` for each text."""
        logits, counts = self.logits([text.decode(errors="replace") for text in texts])
        probs = self.calibrated(logits, counts)
        has_letters = counts[:, 0] > 0
        labels = np.where(
            has_letters, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        columns = [pa.array(labels.tolist()), probs.max(axis=1) * has_letters]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def _augment_with_excerpts(
    examples: Sequence[Example], languages: Sequence[str], rng: np.random.Generator
) -> list[tuple[str, int]]:
    """Pair each text and random excerpts with a language index, skipping any without letters."""
    samples = []
    for example in examples:
        text = example.text.decode(errors="replace")
        sizes = [size for size in _EXCERPT_CHARACTERS if size < len(text)]
        starts = [rng.integers(len(text) - size) for size in sizes]
        texts = [
            text,
            *(text[i : i + size] for i, size in zip(starts, sizes, strict=True)),
        ]
        samples += [
            (t, languages.index(example.label))
            for t in texts
            if any(map(str.isalpha, t))
        ]
    return samples


def _train_sgd(
    model: LanguageModel,
    samples: list[tuple[str, int]],
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place using SGD on cross-entropy loss with linear learning rate decay."""
    bags = []
    for text, label in samples:
        buckets, counts = np.unique(
            np.concatenate(list(subwords(text))), return_counts=True
        )
        freqs = (counts / counts.sum()).astype(np.float32)
        bags.append((buckets.astype(np.int32), freqs, label))
    sample_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, sample_idx in enumerate(sample_order):
        buckets, freqs, label = bags[sample_idx]
        lr = _LEARNING_RATE * (1 - step / len(sample_order))
        embedded = model.embeddings.take(buckets, axis=0)
        hidden = freqs @ embedded
        error = _softmax(hidden @ model.output)
        error[label] -= 1
        # Normalize each update by its input's squared norm so long texts train as fast as short ones.
        update = np.outer(freqs, lr / (freqs @ freqs) * (model.output @ error))
        model.embeddings[buckets] = embedded - update
        model.output[:] -= np.outer(
            hidden, lr / (_DIMENSIONS + hidden @ hidden) * error
        )


def _calibrate(
    model: LanguageModel, samples: list[tuple[str, int]], precision: float
) -> LanguageModel:
    """Calibrate confidence on held-out samples and select a threshold that meets ``precision``."""
    texts, labels = zip(*samples, strict=True)
    outputs = model.logits(texts)
    # Label smoothing (one pseudo-error) prevents overconfidence when every prediction is correct.
    eps = 1 / (len(samples) + 2)
    targets = np.eye(len(model.languages))[list(labels)] * (1 - eps) + eps / len(
        model.languages
    )
    grid = product(np.geomspace(0.25, 16, 19), np.geomspace(1, 256, 9))
    best_model = max(
        (
            replace(model, sharpness=scale, half_evidence=midpoint)
            for scale, midpoint in grid
        ),
        key=lambda candidate: np.sum(
            targets * np.log(candidate.calibrated(*outputs) + 1e-300)
        ),
    )
    probs = best_model.calibrated(*outputs)
    order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    valid_cutoffs = order[
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ]
    min_score = probs.max(axis=1)[valid_cutoffs].min(initial=1.0)
    return replace(best_model, threshold=max(float(min_score), _MIN_THRESHOLD))


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 2_500,
    max_bytes: int = 16 << 20,
    epochs: int = 3,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with a null ``doc_id``, ``lang`` or ``text`` are skipped, and other columns are ignored.
    With no labelled text, the model always predicts ``und`` and accepts no predictions.

    Args:
        max_rows: Maximum number of documents to sample, balanced across languages.
        max_bytes: Maximum total bytes of text to sample.
        precision: Target precision of accepted predictions.
    """
    require_positive(epochs=epochs)
    labels = docs.select("doc_id", col("lang").alias("label"))
    examples = labelled_sample(docs, labels, max_rows, max_bytes, seed)
    languages = sorted({example.label for example in examples}) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so unseen subwords do not favor any language.
    model = LanguageModel(
        languages,
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
            np.float32
        ),
    )
    training, calibration = [], []
    for language in languages:
        for i, example in enumerate((e for e in examples if e.label == language), 1):
            (training if i % _CALIBRATION_EVERY else calibration).append(example)
    samples = _augment_with_excerpts(training, languages, rng)
    if not samples:
        return replace(model, threshold=np.inf)
    _train_sgd(model, samples, epochs, rng)
    return _calibrate(
        model, _augment_with_excerpts(calibration, languages, rng) or samples, precision
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model and its calibration parameters to a new directory."""
    write_weights(spark, vars(model), path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    weights = read_weights(spark, path)
    matrices = {name: weights.pop(name) for name in ("embeddings", "output")}
    return LanguageModel(
        **matrices, **{name: value.tolist() for name, value in weights.items()}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score``, and ``accepted`` (score meets the threshold).

    Predictions use the full ``text`` and no other column. Null texts and texts without letters get
    ``und`` with score 0, and ties resolve to the language that sorts first. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. The three output
    columns are overwritten if present; all others pass through.
    """
    scored_df = wrap(
        docs, guess=map_texts("text", model.predict, "language string, score double")
    )
    score = col("guess.score")
    return unwrap(
        scored_df,
        lang_pred=col("guess.language"),
        score=score,
        accepted=score >= model.threshold,
    )
