"""Score texts with an n-gram language model using Katz backoff.

An n-gram seen ``c`` times has probability ``discount(c) * c / total(context)``, with Good-Turing
discounts for small counts. An unseen n-gram gets its context's backoff weight times its
probability under the next shorter context. Weights are normalised so that each context's
probabilities sum to exactly one, treating all out-of-vocabulary words as one extra word. See Katz,
"Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer", 1987.

No n-gram is pruned, and no table is broadcast or collected: the model is stored in Parquet tables,
partitioned by order and key range, and queried with distributed lookups (``packed``).
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymesh.arguments import require_positive
from tallymesh.llm import packed
from tallymesh.llm.frames import snapshot_with_shuffle_cleanup, eager_shuffle_cleanup
from tallymesh.llm.packed import Record
from tallymesh.llm.token_blocks import TokenBlock, token_blocks
from tallymesh.plans.scratch import PARQUET_OPTIONS, scratch_folder, temporary_snapshots
from tallymesh.storage import files

BLOCK_BYTES = 6 << 20
BUCKET_TOKENS = 1 << 20

_TABLE_SCHEMA = "bucket long, keys binary, values binary"
_COUNTS_SCHEMA = f"{_TABLE_SCHEMA}, histogram array<long>"
_SCORES = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class KatzModel:
    """The location of a model's tables, and its metadata.

    Attributes:
        tokens: The number of training tokens.
        vocabulary: The number of distinct training tokens.
        unknown: The count mass that unigram discounting reserves for out-of-vocabulary words.
        discounts: For each order, the factors for counts 0, 1, ...; the last covers higher counts.
    """

    path: str
    buckets: int
    tokens: int
    vocabulary: int = 0
    unknown: float = 0.0
    discounts: Sequence[Sequence[float]] = ()

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.discounts)


def good_turing_discounts(histogram: Sequence[int], cutoff: int) -> list[float]:
    """Compute Katz discount factors for counts 0 to ``cutoff + 1`` from n-gram counts of counts.

    A factor defaults to 1 (no discount) if the counts are too irregular to put it between 0 and 1.
    """
    factors = [1.0] * (cutoff + 2)
    cutoff_correction = (cutoff + 1) * histogram[cutoff + 1]
    for count in range(1, cutoff + 1):
        if histogram[count] and cutoff_correction < histogram[1]:
            ratio = (count + 1) * histogram[count + 1] / (count * histogram[count])
            factor = (ratio * histogram[1] - cutoff_correction) / (
                histogram[1] - cutoff_correction
            )
            if 0 < factor < 1:
                factors[count] = factor
    return factors


def _reserve_unseen_mass(
    total: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount where discounting leaves no unseen mass, to avoid zero probabilities."""
    pseudocount = unseen_mass == 0
    return total + pseudocount, unseen_mass + pseudocount


def _counts_table(order: int) -> str:
    return f"counts/order={order}"


def _contexts_table(order: int) -> str:
    return f"contexts/order={order}"


class _TokenStats:
    """Per-token counts, discounts and probabilities for a block, from model table lookups."""

    def __init__(
        self, model: KatzModel, block: Record, lookups: Mapping[str, pa.Table]
    ) -> None:
        self.model = model
        self.block = TokenBlock(block)
        self.answers = lookups

    def counts(self, order: int) -> np.ndarray:
        keys = self.block.ngrams(order)
        results = self.answers[_counts_table(order)]
        return packed.unpack_lookup_results(
            keys, results, self.model.buckets, np.int64, 1
        )[:, 0]

    def discounts(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.model.discounts[order - 1], counts, mode="clip")

    def probabilities(self, order: int) -> np.ndarray:
        """Compute each token's probability, recursively backing off to lower orders."""
        if order == 1:
            total, unseen_mass = _reserve_unseen_mass(
                self.model.tokens, self.model.unknown
            )
            backoff_probs = unseen_mass / total
        else:
            backoff_probs = self.probabilities(order - 1)
            keys = self.block.contexts(order)
            results = self.answers[_contexts_table(order)]
            total, weight = packed.unpack_lookup_results(
                keys, results, self.model.buckets, np.float64, 2
            ).T
            backoff_probs *= np.where(total > 0, weight, 1)
        counts = self.counts(order)
        discounted_probs = self.discounts(order, counts) * counts / np.maximum(total, 1)
        return np.where(counts > 0, discounted_probs, backoff_probs)


def _table_row(packets: pa.Table, keys: np.ndarray, values: np.ndarray) -> Record:
    bucket = packets["bucket"][0].as_py()
    return {
        "bucket": bucket,
        "keys": packed.pack_keys(keys),
        "values": packed.pack(values),
    }


def _write_table(table: DataFrame, model: KatzModel, name: str) -> DataFrame:
    path = f"{model.path}/{name}"
    with eager_shuffle_cleanup(table.sparkSession):
        table.write.options(**PARQUET_OPTIONS).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _count(blocks: DataFrame, model: KatzModel, cutoff: int) -> KatzModel:
    """Write the n-gram counts for the next order and return the model with their discounts."""
    order, last_bin = model.order + 1, cutoff + 2

    def count_block(block: Record) -> pa.Table:
        keys, counts = np.unique(TokenBlock(block).ngrams(order), return_counts=True)
        return packed.build_packets(block["block"], keys, model.buckets, counts)

    def count_bucket(packets: pa.Table) -> pa.Table:
        keys, counts = packed.sum_packets(packets, np.int64, 1)
        histogram = np.bincount(counts[:, 0].clip(max=last_bin), minlength=last_bin + 1)
        return pa.Table.from_pylist(
            [_table_row(packets, keys, counts) | {"histogram": histogram}]
        )

    by_bucket = packed.map_blocks_to_packets(blocks, count_block).groupBy("bucket")
    bucket_counts = by_bucket.applyInArrow(count_bucket, _COUNTS_SCHEMA)
    table = _write_table(bucket_counts, model, _counts_table(order))
    bins = table.agg(
        *(F.sum(col("histogram")[count]) for count in range(last_bin + 1))
    ).first()
    histogram = [ngrams or 0 for ngrams in bins]
    factors = good_turing_discounts(histogram, cutoff)
    updated_model = replace(model, discounts=[*model.discounts, factors])
    if order > 1:
        return updated_model
    unseen_mass = sum(
        (1 - factor) * count * histogram[count] for count, factor in enumerate(factors)
    )
    return replace(updated_model, vocabulary=sum(histogram), unknown=unseen_mass)


def _write_backoff_weights(
    blocks: DataFrame, model: KatzModel, lookups: Mapping[str, DataFrame]
) -> None:
    """Write the total count and backoff weight of each context at the model's highest order."""

    def sum_block(block: Record, block_lookups: Mapping[str, pa.Table]) -> pa.Table:
        stats = _TokenStats(model, block, block_lookups)
        counts = stats.counts(model.order)
        # Weight each occurrence by 1 / count so that each distinct n-gram contributes once.
        lower_order_mass = stats.probabilities(model.order - 1) / counts
        unseen_mass = 1 - stats.discounts(model.order, counts)
        terms = np.stack([np.ones(len(counts)), unseen_mass, lower_order_mass])
        keys, sums = packed.sum_by_key(stats.block.contexts(model.order), terms.T)
        return packed.build_packets(block["block"], keys, model.buckets, sums)

    def compute_weights(packets: pa.Table) -> pa.Table:
        keys, sums = packed.sum_packets(packets, np.float64, 3)
        total, unseen_mass = _reserve_unseen_mass(sums[:, 0], sums[:, 1])
        weight = unseen_mass / total / (1 - sums[:, 2])
        return pa.Table.from_pylist(
            [_table_row(packets, keys, np.stack([total, weight], axis=1))]
        )

    by_bucket = packed.map_blocks_with_lookups(
        blocks, lookups, sum_block, packed.PACKET_SCHEMA
    ).groupBy("bucket")
    _write_table(
        by_bucket.applyInArrow(compute_weights, _TABLE_SCHEMA),
        model,
        _contexts_table(model.order),
    )


def _fetch(
    blocks: DataFrame, model: KatzModel, order: int, contexts: bool, replicas: int = 1
) -> dict[str, DataFrame]:
    """Look up the n-grams or contexts of the given order for all blocks."""
    name = _contexts_table(order) if contexts else _counts_table(order)

    def extract_keys(row: Record) -> np.ndarray:
        block = TokenBlock(row)
        return block.contexts(order) if contexts else block.ngrams(order)

    table = blocks.sparkSession.read.schema(_TABLE_SCHEMA).parquet(
        f"{model.path}/{name}"
    )
    return {
        name: snapshot_with_shuffle_cleanup(
            packed.look_up(blocks, extract_keys, table, model.buckets, replicas)
        ).frame
    }


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    cutoff: int = 5,
    path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    bucket_tokens: int = BUCKET_TOKENS,
) -> KatzModel:
    """Fit a Katz backoff model on all tokens in ``docs``.

    A null or empty text contributes only its end-of-text token, duplicate rows are counted each
    time, and columns other than ``doc_id`` and ``text`` are ignored. Empty input gives a model in
    which all words are out of vocabulary.

    Args:
        cutoff: The largest count that is discounted.
        path: A new directory for the model, readable by ``load_katz``. By default the model is
            kept for the lifetime of the Spark application.
        block_bytes: Bytes of text that a task holds at a time. Does not affect the result.
        bucket_tokens: Training tokens per bucket (key range) of a table. Does not affect the
            result.
    """
    require_positive(
        order=order, cutoff=cutoff, block_bytes=block_bytes, bucket_tokens=bucket_tokens
    )
    path = path or scratch_folder(docs.sparkSession, "katz").path
    with temporary_snapshots():
        corpus = token_blocks(docs, block_bytes)
        blocks = corpus.frame
        tokens = corpus.stats["tokens"]
        model = _count(
            blocks, KatzModel(path, tokens // bucket_tokens + 1, tokens), cutoff
        )
        lookups: dict[str, DataFrame] = {}
        while model.order < order:
            lookups |= _fetch(blocks, model, model.order, contexts=model.order > 1)
            model = _count(blocks, model, cutoff)
            lookups |= _fetch(blocks, model, model.order, contexts=False)
            _write_backoff_weights(blocks, model, lookups)
    files.write_text_atomically(
        docs.sparkSession, f"{path}/model.json", json.dumps(asdict(model))
    )
    return model


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that ``fit_katz`` saved to ``path``."""
    return KatzModel(
        **json.loads(files.read_text(spark, f"{path}/model.json")) | {"path": path}
    )


def score_katz(
    docs: DataFrame,
    model: KatzModel,
    block_bytes: int = BLOCK_BYTES,
    bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each document.

    ``score`` is the log10 probability of the full text. ``base_score`` is the same under a baseline
    unigram model with add-0.5 smoothing. ``n_known`` counts the tokens seen in training.

    Each row is scored independently, even with a null or duplicate ``doc_id``; empty input gives
    no rows. A null or empty text has only its end-of-text token. Other columns are ignored.

    Args:
        bucket_tokens: Approximate number of tokens a task looks up at a time, even when ``docs``
            is much larger than the training corpus. Does not affect the result.
    """
    require_positive(block_bytes=block_bytes, bucket_tokens=bucket_tokens)
    corpus = token_blocks(docs, block_bytes)
    blocks = corpus.frame
    replicas = max(1, corpus.stats["tokens"] // (model.buckets * bucket_tokens))
    lookups: dict[str, DataFrame] = {}
    for order in range(model.order, 0, -1):
        lookups |= _fetch(blocks, model, order, contexts=False, replicas=replicas)
    for order in range(model.order, 1, -1):
        lookups |= _fetch(blocks, model, order, contexts=True, replicas=replicas)

    def score_block(block: Record, block_lookups: Mapping[str, pa.Table]) -> pa.Table:
        stats = _TokenStats(model, block, block_lookups)
        doc_starts = stats.block.firsts
        score = np.add.reduceat(np.log10(stats.probabilities(model.order)), doc_starts)
        counts = stats.counts(1)
        smoothed = (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        n_known = np.add.reduceat(counts > 0, doc_starts, dtype=np.int64)
        base_score = np.add.reduceat(np.log10(smoothed), doc_starts)
        columns = [block["doc_ids"], stats.block.lengths, n_known, base_score, score]
        return pa.table(columns, schema=_SCORES)

    scores = packed.map_blocks_with_lookups(blocks, lookups, score_block, _SCORES)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
