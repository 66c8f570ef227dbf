"""Minimizer-based bucket keys that co-locate suffixes with equal prefixes and preserve locality.

A suffix's *window* is its first ``length`` bytes, and its *minimizer* is the short substring of
the window with the smallest hash. Equal windows have equal minimizers, and a long *run* of
consecutive windows shares one minimizer, so the run can be shuffled as a single text segment.
Hashes are used only for partitioning: a collision slightly enlarges a bucket but does not affect
the result.
"""

from collections.abc import Iterator

import numpy as np

from tallymesh.llm.arrays import (
    run_start_mask,
    sequence_lengths,
    lengths_to_offsets,
    mix64,
    slices,
)

_MAX_ANCHOR_BYTES = 64

# Number of windows hashed at a time, sized to keep the working arrays in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 16


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to ``length`` elements by doubling."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, using their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & index_mask).view(np.int64)


def _window_keys(
    data: np.ndarray, length: int, band_width: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket key and minimizer position for each window of ``data``."""
    minimizer_bytes = min(_MAX_ANCHOR_BYTES, (length + 1) // 2)
    hashes = _substring_hashes(data, minimizer_bytes)
    minimizer_pos = _leftmost_minima(hashes, length - minimizer_bytes + 1)
    if band_width is None:
        return hashes[minimizer_pos], minimizer_pos
    bands = (minimizer_pos - np.arange(len(minimizer_pos))) // band_width
    overlap_hashes = _substring_hashes(data, length - band_width + 1)[
        minimizer_pos - bands * band_width
    ]
    return overlap_hashes + bands.view(np.uint64), minimizer_pos


def window_runs(
    texts: list[bytes], length: int, band_width: int | None = None
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Group the windows of each text into consecutive runs that share a key.

    Yields the text index of each run, along with the columns ``start``, ``windows``, ``key`` and
    ``recurs``, which indicates whether the minimizer occurs again within the run.

    Setting ``band_width`` gives finer-grained keys: windows whose minimizer offsets fall in the
    same band overlap in all but ``band_width - 1`` bytes, and are keyed by that overlap. A width
    of 1 therefore separates all distinct windows.
    """
    origins = np.array(
        [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK)
        ]
    )
    segments = [
        memoryview(texts[row])[pos : pos + _WINDOWS_PER_CHUNK + length - 1]
        for row, pos in origins
    ]
    sizes = sequence_lengths(segments)
    for chunk in slices(sizes, _WINDOWS_PER_CHUNK):
        keys, minimizer_pos = _window_keys(
            np.frombuffer(b"".join(segments[chunk]), np.uint8), length, band_width
        )
        offsets = lengths_to_offsets(sizes[chunk])
        segment_starts = offsets[:-1]
        valid_ends = offsets[1:] - length + 1
        bounds = np.unique(
            np.concatenate(
                [np.flatnonzero(run_start_mask(keys)), segment_starts, valid_ends]
            )
        )
        segment_ids = np.searchsorted(segment_starts, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < valid_ends[segment_ids]
        run_starts = bounds[:-1][is_valid]
        run_ends = bounds[1:][is_valid]
        segment_ids = segment_ids[is_valid]
        rows, text_offsets = origins[chunk][segment_ids].T
        yield rows, {
            "start": text_offsets + run_starts - segment_starts[segment_ids],
            "windows": run_ends - run_starts,
            "key": keys[run_starts].view(np.int64),
            "recurs": minimizer_pos[run_starts] != minimizer_pos[run_ends - 1],
        }
