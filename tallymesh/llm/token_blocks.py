"""Pack documents into blocks of hashed tokens, so n-grams of any order need no shuffle.

A text is tokenized into ASCII-lowercased words followed by one end marker. N-grams are keyed by
64-bit hashes: with a trillion n-grams, about one lookup in twenty million hits a collision.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tallymesh.llm.arrays import lengths_to_offsets, mix64
from tallymesh.llm.frames import snapshot_with_shuffle_cleanup
from tallymesh.llm.packed import Record, pack, unpack
from tallymesh.llm.texts import hash_strings, text_slices, utf8
from tallymesh.plans.scratch import Snapshot

# Whitespace is never a word, so it is safe to use for the begin and end markers.
_BEGIN, _END = b"\t", b"\n"

_SCHEMA = "doc_ids array<long>, vocabulary binary, tokens binary, size long"


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["bytes"], block_bytes):
            texts = (text.as_py() for text in batch["bytes"][rows])
            tokens = hash_strings(
                chain.from_iterable((*text.lower().split(), _END) for text in texts)
            )
            vocabulary, token_ids, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            # Assign the smallest ids to the most frequent tokens to improve compression.
            by_frequency = np.argsort(-counts, kind="stable")
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [batch["doc_id"][rows].to_pylist()], pa.list_(pa.int64())
                    ),
                    "vocabulary": [
                        pack(np.diff(vocabulary[by_frequency], prepend=np.uint64(0)))
                    ],
                    "tokens": [pack(np.argsort(by_frequency)[token_ids])],
                    "size": [len(tokens)],
                }
            )


def token_blocks(docs: DataFrame, block_bytes: int) -> Snapshot:
    """Tokenize documents into one row per roughly ``block_bytes`` of text.

    Documents are never split across blocks. ``stats["tokens"]`` holds the total token count.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("bytes"))
    blocks = texts.mapInArrow(partial(_build_blocks, block_bytes=block_bytes), _SCHEMA)
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return snapshot_with_shuffle_cleanup(
        blocks_with_ids, tokens=coalesce(F.sum("size"), lit(0))
    )


class TokenBlock:
    """Decoded tokens from one row of ``token_blocks``.

    Attributes:
        lengths: The number of tokens in each document.
        firsts: The offset of each document's first token.
    """

    def __init__(self, block: Record) -> None:
        self._begin, end_hash = hash_strings([_BEGIN, _END])
        self._tokens = np.cumsum(unpack(block["vocabulary"], np.uint64))[
            unpack(block["tokens"])
        ]
        self.lengths = np.diff(np.flatnonzero(self._tokens == end_hash), prepend=-1)
        self.firsts = lengths_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram of length ``order`` ending at each token."""
        if order == 1:
            return self._tokens
        return mix64(self.contexts(order)) + self._tokens

    def contexts(self, order: int) -> np.ndarray:
        """Return the hash of the ``order - 1`` tokens preceding each token in its document."""
        keys = np.roll(self.ngrams(order - 1), 1)
        keys[self.firsts] = self._begin
        return keys
