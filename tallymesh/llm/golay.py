"""Fuzzy hashing with the binary Golay code.

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word's *indices* identify the codewords that it and its 23 one-bit neighbours decode
to; there are either one or six. Two words that differ in at most two bits share a neighbour,
and therefore an index. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a
Fault-Tolerant Indexing", 2000.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_INDICES = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CORRECTABLE_BITS = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all masks of ``width`` bits with at most ``max_flips`` bits set."""
    choices = (combinations(range(width), count) for count in range(max_flips + 1))
    return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per word in ascending order; a single index is repeated six times."""
    errors = np.array(bit_flip_masks(WORD_BITS, _CORRECTABLE_BITS))
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    flips = np.array(bit_flip_masks(WORD_BITS, 1))
    # The code is linear, so a neighbour's syndrome is the XOR of the word's and the flip mask's.
    corrections = error_by_syndrome[_syndromes(words)[:, None] ^ _syndromes(flips)]
    indices = np.sort((words[:, None] ^ flips ^ corrections) >> _CHECK_BITS, axis=1)
    # When there are six indices, exactly four of the 24 words decode to each.
    return indices[:, :: len(flips) // MAX_INDICES]
