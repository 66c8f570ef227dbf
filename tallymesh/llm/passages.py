"""Extract a fixed-length vector of frequency features per passage for the quality classifier."""

import string

import numpy as np

from tallymesh.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    mix64,
    concat_ranges,
)
from tallymesh.llm.words import Words

PASSAGE_WORDS = 64

# Byte classes. Unlisted bytes fall into two extra classes: other ASCII and non-ASCII.
_BYTE_GROUPS = (
    " \t\x0b\x0c",
    "\n\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 2
_CLASS_BY_BYTE = {
    ord(char): class_id for class_id, group in enumerate(_BYTE_GROUPS) for char in group
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(b, len(_BYTE_GROUPS) + (b >= 0x80)) for b in range(256)
)

_LENGTH_BINS = 16
_GAP_BINS = 9
_WORD_BINS = 32

NUM_FEATURES = _BYTE_CLASSES + _LENGTH_BINS + 2 * _GAP_BINS + _WORD_BINS + 1


def _repeat_gaps(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of the gap to each hash's previous occurrence, or 0 if none is near."""
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64))
    positions = (packed & position_mask).view(np.int64)
    gap_bits = np.frexp(np.diff(positions, prepend=0))[1]
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions] = np.where(
        run_start_mask(packed & ~position_mask) | (gap_bits >= _GAP_BINS), 0, gap_bits
    )
    return gaps


def _bin_frequencies(sizes: np.ndarray, bins: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a normalized histogram per passage, splitting ``bins`` into runs of ``sizes``."""
    flat_idx = np.repeat(np.arange(len(sizes)) * num_bins, sizes)
    flat_idx += bins
    return (
        np.bincount(flat_idx, minlength=len(sizes) * num_bins).reshape(-1, num_bins)
        / sizes[:, None]
    )


def passage_features(texts: list[bytes]) -> list[np.ndarray]:
    """Return a feature matrix for each text, with one row per passage.

    Each text must contain at least one word and is split evenly into passages of at most
    ``PASSAGE_WORDS`` words. Features are normalized histograms of byte classes, word lengths, repeat
    distances for words and bigrams, and word hashes, followed by the passage length as a fraction
    of the maximum. All features are square-root transformed.
    """
    words = Words.of(texts)
    num_passages = -(-words.counts // PASSAGE_WORDS)
    text_idx = parent_indices(num_passages)
    passage_idx = concat_ranges(np.zeros_like(num_passages), num_passages)
    first_words = (
        lengths_to_offsets(words.counts)[text_idx]
        + passage_idx * words.counts[text_idx] // num_passages[text_idx]
    )
    sizes = np.diff(first_words, append=len(words.hashes))
    starts = np.where(
        passage_idx == 0, words.text_offsets[text_idx], words.begins[first_words]
    )
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )

    # Salt hashes with the text index so repeats are only counted within the same text.
    word_hashes = mix64(words.hashes + parent_indices(words.counts).view(np.uint64))
    bigram_hashes = mix64(
        mix64(np.append(np.uint64(0), word_hashes[:-1])) + word_hashes
    )
    features = [
        _bin_frequencies(
            np.diff(starts, append=len(byte_classes)), byte_classes, _BYTE_CLASSES
        ),
        _bin_frequencies(
            sizes, np.minimum(words.lengths, _LENGTH_BINS) - 1, _LENGTH_BINS
        ),
        _bin_frequencies(sizes, _repeat_gaps(word_hashes), _GAP_BINS),
        _bin_frequencies(sizes, _repeat_gaps(bigram_hashes), _GAP_BINS),
        _bin_frequencies(
            sizes, words.hashes.view(np.int64) & _WORD_BINS - 1, _WORD_BINS
        ),
        sizes[:, None] / PASSAGE_WORDS,
    ]
    return np.split(
        np.sqrt(np.hstack(features), dtype=np.float32), np.cumsum(num_passages)[:-1]
    )
