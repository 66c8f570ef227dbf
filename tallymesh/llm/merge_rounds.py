"""Vectorized byte-pair encoding (BPE) merges for a batch of words in one flat symbol array."""

import heapq
from dataclasses import dataclass

import numpy as np

from tallymesh.llm.arrays import run_start_mask, parent_indices, mix64

# Each round applies one merge per word, so a word with thousands of characters would be scanned
# thousands of times. After this many rounds, a heap applies the remaining merges in the same order.
MAX_ROUNDS = 128

_NO_MERGE = np.iinfo(np.int32).max
_SLOT_BITS = 18


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules. The lowest rank merges first; ties go to the leftmost pair.

    Attributes:
        pairs: Pairs packed as ``left << 32 | right``, sorted by hash. The last row is a sentinel.
        hashes: Collision-free hashes of the pairs, in ascending order.
        starts: Index of the first row for each hash prefix.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from ``(left, right, rank, result)`` tuples."""
        rows = np.array([(left << 32 | right, *rest) for left, right, *rest in merges])
        hashes = mix64(rows[:, 0].view(np.uint64))
        pairs, ranks, results = np.vstack(
            [rows[np.argsort(hashes)], (-1, _NO_MERGE, 0)]
        ).T.copy()
        hashes = np.append(np.sort(hashes), ~np.uint64(0))
        starts = np.searchsorted(_leading_bits(hashes), np.arange(1 << _SLOT_BITS))
        return cls(
            pairs, ranks, results.astype(np.int32), hashes, starts.astype(np.int32)
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or -1 (the sentinel row) if it is not found."""
        query_hashes = mix64((left.astype(np.int64) << 32 | right).view(np.uint64))
        rows = self.starts[_leading_bits(query_hashes)]
        pending = np.flatnonzero(self.hashes[rows] < query_hashes)
        while pending.size:
            rows[pending] += 1
            pending = pending[self.hashes[rows[pending]] < query_hashes[pending]]
        return np.where(self.hashes[rows] == query_hashes, rows, -1)


def _merge_long_word(word: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    symbols: list[int | None] = [None, *word, None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))

    def find_merge(pos: int) -> tuple[int, int] | None:
        if symbols[pos] is None or symbols[next_pos[pos]] is None:
            return None
        return merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    heap = sorted(
        (merge[0], pos, merge) for pos in range(len(word)) if (merge := find_merge(pos))
    )
    while heap:
        _, pos, merge = heapq.heappop(heap)
        if find_merge(pos) != merge:
            continue
        symbols[pos], symbols[next_pos[pos]] = merge[1], None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for affected_pos in (prev_pos[pos], pos):
            if merge := find_merge(affected_pos):
                heapq.heappush(heap, (merge[0], affected_pos, merge))
    return [symbol for symbol in symbols if symbol is not None]


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs within each word until no rule applies; return the symbols and word lengths."""
    word_ids = parent_indices(lengths).astype(np.int32)
    finished = [(symbols[:0], word_ids[:0])]

    def find_rules(positions: np.ndarray) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        same_word = (next_positions > positions) & (
            word_ids[positions] == word_ids[next_positions]
        )
        return np.where(
            same_word, table.find(symbols[positions], symbols[next_positions]), -1
        )

    symbols = symbols.copy()
    rule_ids = find_rules(np.arange(len(symbols)))
    for _ in range(MAX_ROUNDS):
        if not symbols.size:
            break
        starts = np.flatnonzero(run_start_mask(word_ids))
        best = np.minimum.reduceat(
            table.ranks[rule_ids] << 32 | np.arange(len(rule_ids)), starts
        )
        can_merge = best >> 32 != _NO_MERGE
        is_active = np.repeat(can_merge, np.diff(starts, append=len(word_ids)))
        finished.append((symbols[~is_active], word_ids[~is_active]))

        merge_pos = best[can_merge] & 0xFFFFFFFF
        symbols[merge_pos] = table.results[rule_ids[merge_pos]]
        is_active[merge_pos + 1] = False
        active_pos = np.flatnonzero(is_active)
        symbols, word_ids, rule_ids = (
            symbols[active_pos],
            word_ids[active_pos],
            rule_ids[active_pos],
        )
        merge_pos = np.searchsorted(active_pos, merge_pos)
        affected_pos = np.concatenate([merge_pos, merge_pos[merge_pos > 0] - 1])
        rule_ids[affected_pos] = find_rules(affected_pos)

    if symbols.size:
        ranked_results = zip(table.ranks.tolist(), table.results.tolist(), strict=True)
        merges = dict(zip(table.pairs.tolist(), ranked_results, strict=True))
        starts = np.flatnonzero(run_start_mask(word_ids))
        for word_id, word in zip(
            word_ids[starts], np.split(symbols, starts[1:]), strict=True
        ):
            merged_word = np.array(_merge_long_word(word.tolist(), merges), np.int32)
            finished.append((merged_word, np.full(len(merged_word), word_id)))

    symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
    return symbols[np.argsort(word_ids, kind="stable")], np.bincount(
        word_ids, minlength=len(lengths)
    )
