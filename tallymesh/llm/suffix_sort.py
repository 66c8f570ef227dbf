"""Sort one bucket of suffixes using a difference cover.

A difference cover modulo ``period`` is a set of residues such that, for any two positions, some
common shift smaller than ``period`` maps both into the set. Once the suffixes at those sample
positions are ranked, two suffixes that share their first ``period`` bytes can be ordered with a
single rank comparison, regardless of the length of their common prefix. See Karkkainen, "Fast BWT
in Small Space by Blockwise Suffix Sorting", 2007.
"""

import numpy as np

from tallymesh.llm.arrays import run_start_mask

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
}

_WORD_BYTES = 8


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def _cover_shift_table(period: int) -> np.ndarray:
    """Build a lookup table of the smallest shift that maps each residue pair into the cover."""
    residues = np.arange(period)
    in_cover = np.isin(
        (residues[:, None] + residues) % period, DIFFERENCE_COVERS[period]
    )
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


class DifferenceCoverSample:
    """Ranked sample suffixes of a text, used to compare suffixes on their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int) -> None:
        self.depth = depth
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= depth
        )
        # Ranks cover as many full periods as fit within the depth after the largest shift.
        self._reach = (depth - self.period + 1) // self.period
        self._shifts = _cover_shift_table(self.period)
        size = len(text) + 2 * self.period
        padded = text.ljust(size + _WORD_BYTES, b"\0")
        self._words = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
        self._ranks = self._rank_sample(len(text))

    def _bytes_at(self, positions: np.ndarray, num_bytes: int) -> np.ndarray:
        return self._words[positions] >> np.uint64(8 * (_WORD_BYTES - num_bytes))

    def head_ranks(self, positions: np.ndarray) -> np.ndarray:
        """Rank suffixes by their first ``period`` bytes, using 64-bit (rank, next bytes) keys."""
        ranks = np.zeros(len(positions), np.uint64)
        offset = 0
        while offset < self.period:
            num_bytes = min(
                (64 - int(ranks.max()).bit_length()) // 8, self.period - offset
            )
            next_bytes = self._bytes_at(positions + offset, num_bytes)
            ranks = _dense_ranks(ranks << np.uint64(8 * num_bytes) | next_bytes)
            offset += num_bytes
        return ranks

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample by prefix doubling, stepping by full periods to stay in the sample."""
        cover = np.array(DIFFERENCE_COVERS[self.period])
        sample = (np.arange(0, size + 1, self.period)[:, None] + cover).ravel()
        ranks = self.head_ranks(sample)
        periods = 1
        while periods < self._reach:
            step = min(periods, self._reach - periods)
            offset = step * len(cover)
            ranks = _dense_ranks(ranks[:-offset] << np.uint64(32) | ranks[offset:])
            periods += step
        ranks_by_position = np.zeros(size + self.period, np.int32)
        ranks_by_position[sample[: len(ranks)]] = ranks
        return ranks_by_position

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``period`` bytes, returning -1, 0 or 1."""
        shift = self._shifts[left % self.period, right % self.period]
        signs = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        tied = np.flatnonzero((signs == 0) & (left != right))
        for offset in range(self._reach * self.period, self.depth, _WORD_BYTES):
            num_bytes = min(_WORD_BYTES, self.depth - offset)
            left_bytes, right_bytes = (
                self._bytes_at(side[tied] + offset, num_bytes) for side in (left, right)
            )
            signs[tied[left_bytes < right_bytes]] = -1
            signs[tied[left_bytes > right_bytes]] = 1
            tied = tied[left_bytes == right_bytes]
        return signs


def singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element groups, given a mask of group starts."""
    return is_group_start & np.append(is_group_start[1:], True)


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; none may be shorter.

    Returns the suffix array and a mask of the entries that differ from their predecessor.
    """
    sample = DifferenceCoverSample(text, depth)
    prefix_ranks = sample.head_ranks(starts)
    order = np.argsort(prefix_ranks)
    suffixes = starts[order]
    is_group_start = run_start_mask(prefix_ranks[order])

    # Vectorized three-way quicksort over all tied groups. Pivot choice affects only running time.
    rng = np.random.default_rng(0)
    pending = np.flatnonzero(~singleton_mask(is_group_start))
    while pending.size:
        tied = suffixes[pending]
        group_starts = np.flatnonzero(is_group_start[pending])
        group_ids = np.cumsum(is_group_start[pending]) - 1
        pivots = tied[
            group_starts + rng.integers(np.diff(group_starts, append=len(pending)))
        ]
        signs = sample.compare(tied, pivots[group_ids])
        sort_keys = 3 * group_ids + signs
        order = np.argsort(sort_keys, kind="stable")
        suffixes[pending], is_group_start[pending] = tied[order], run_start_mask(
            sort_keys[order]
        )
        pending = pending[
            (signs[order] != 0) & ~singleton_mask(is_group_start[pending])
        ]
    return suffixes, is_group_start
