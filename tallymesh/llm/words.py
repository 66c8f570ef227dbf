"""Vectorized tokenization and word hashing for a batch of texts, without per-word objects."""

from dataclasses import dataclass

import numpy as np

from tallymesh.llm.arrays import sequence_lengths, lengths_to_offsets, mix64
from tallymesh.llm.texts import hash_strings

_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)

# Longer words are rare, so they are hashed individually.
_MAX_PLAIN_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a space.
        text_offsets: The start offset of each text in ``data``, followed by the length of ``data``.
        begins: The start offset of each word in ``data``.
        counts: The number of words in each text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Tokenize texts without normalization. Word hashes are stable across batches."""
        buffer = b" ".join([*texts, b" " * _LIMB_BYTES])
        text_offsets = lengths_to_offsets(sequence_lengths(texts) + 1)
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        lengths = ends - starts

        limbs = np.ndarray(len(data), "<u8", buffer, strides=1)
        hashes = mix64(lengths.view(np.uint64))
        for offset in range(0, _MAX_PLAIN_WORD_BYTES, _LIMB_BYTES):
            indices = np.flatnonzero(lengths > offset) if offset else slice(None)
            limb = limbs[starts[indices] + offset] & _LIMB_MASKS.take(
                lengths[indices] - offset, mode="clip"
            )
            hashes[indices] = mix64(mix64(mix64(hashes[indices] ^ limb)))
        indices = np.flatnonzero(lengths > _MAX_PLAIN_WORD_BYTES)
        hashes[indices] = hash_strings(
            buffer[span] for span in map(slice, starts[indices], ends[indices])
        )
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(data, text_offsets, starts, lengths, hashes, counts)
