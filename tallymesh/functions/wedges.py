"""Triangle counting by closing wedges (two-edge paths) in a bounded partition of shuffled edges."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose weight, excluding the last element, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def count_matches(probes: np.ndarray, keys: np.ndarray) -> int:
    """Count the ``probes`` that occur in ``keys``, which must be sorted in ascending order."""
    probes = np.sort(probes)
    return int(
        np.count_nonzero(
            keys.take(np.searchsorted(keys, probes), mode="clip") == probes
        )
    )


def count_local_triangles(endpoints: np.ndarray, rows: int) -> int:
    """Count the triangles in a simple graph, checking wedges in batches of about ``rows``.

    ``endpoints`` is a flattened edge list: ``[src0, dst0, src1, dst1, ...]``.
    """
    codes, vertices = pd.factorize(endpoints)
    rank = np.empty(len(vertices), np.int64)
    rank[np.argsort(np.bincount(codes))] = np.arange(len(vertices))
    src_rank = rank[codes[::2]]
    dst_rank = rank[codes[1::2]]
    edges = np.sort(
        np.minimum(src_rank, dst_rank) << 32 | np.maximum(src_rank, dst_rank)
    )
    source, target = edges >> 32, edges & 0xFFFFFFFF
    next_edge = np.arange(1, len(edges) + 1)
    wedge_counts = np.cumsum(np.bincount(source))[source] - next_edge
    triangles = 0
    for batch in slices_by_weight(wedge_counts, rows):
        wedge_ends = target[concat_ranges(next_edge[batch], wedge_counts[batch])]
        triangles += count_matches(
            np.repeat(target[batch] << 32, wedge_counts[batch]) | wedge_ends, edges
        )
    return triangles
