"""Adjacency list compression and top-k ranking of non-neighbours by common neighbour count.

Neighbours are stored in ascending order, each as a delta-encoded id and a bitmask. Both values
are written as varints with seven data bits per byte.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep batches small enough to sort within the CPU cache.
_LISTS_PER_BATCH = 4096


def pack(lists: pa.Array) -> pa.Array:
    """Encode non-empty, ascending lists of ``id, mask`` structs as byte strings."""
    ids, masks = (field.to_numpy() for field in lists.flatten().flatten())
    offsets = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    values = np.column_stack([deltas, masks]).ravel().view(np.uint64)
    byte_widths = 1 + np.searchsorted(
        128 ** np.arange(1, 10, dtype=np.uint64), values, "right"
    )
    byte_offsets = np.r_[0, np.cumsum(byte_widths)]
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while values.size:
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(byte_offsets[2 * offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed lists into per-list lengths and flattened arrays of ids and masks."""
    _, offsets, data = pa.concat_arrays([packed]).cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    varint_ends = np.flatnonzero(data < 128)
    values = data[varint_ends].astype(np.int64)
    pending = np.arange(len(varint_ends))
    positions = varint_ends - 1
    while (continuations := np.flatnonzero(data[positions] > 127)).size:
        pending = pending[continuations]
        positions = positions[continuations]
        values[pending] = values[pending] << 7 | data[positions] & 127
        positions -= 1
    list_offsets = np.searchsorted(varint_ends, offsets) // 2
    lengths = np.diff(list_offsets)
    prefix_sums = np.r_[0, np.cumsum(values[::2])]
    return (
        lengths,
        prefix_sums[1:] - np.repeat(prefix_sums[list_offsets[:-1]], lengths),
        values[1::2],
    )


def _top_k_for_complete_vertices(lists: pa.Table, k: int) -> pa.RecordBatch:
    lengths, ids, masks = unpack(lists["packed"].combine_chunks())
    vertices, first_rows, vertex_codes = np.unique(
        lists["vertex"].to_numpy(), True, True
    )
    candidates, candidate_codes = np.unique(ids, return_inverse=True)
    candidate_masks = np.empty_like(candidates)
    candidate_masks[candidate_codes] = masks
    code_bits = len(candidates).bit_length()
    code_mask = (1 << code_bits) - 1

    # Entries from a vertex's own list sort first among equal pairs, marking existing neighbours.
    base_keys = vertex_codes << (code_bits + 1) | ~lists["is_own"].to_numpy()
    packed_keys = np.sort(np.repeat(base_keys, lengths) | candidate_codes << 1)
    starts = np.flatnonzero(np.diff(packed_keys >> 1, prepend=-1))
    pairs = packed_keys[starts]
    path_counts = np.diff(starts, append=len(packed_keys))
    vertex_idx = pairs >> (code_bits + 1)
    candidate_idx = pairs >> 1 & code_mask
    vertex_masks = np.bitwise_or.reduceat(lists["mask"].to_numpy(), first_rows)
    common_counts = path_counts + np.bitwise_count(
        vertex_masks[vertex_idx] & candidate_masks[candidate_idx]
    )
    is_non_neighbor = (pairs & 1 == 1) & (
        candidates[candidate_idx] != vertices[vertex_idx]
    )

    max_common = common_counts.max()
    rank_keys = np.sort(
        (
            (vertex_idx * max_common + max_common - common_counts) << code_bits
            | candidate_idx
        )[is_non_neighbor]
    )
    vertex_idx = vertex_idx[is_non_neighbor]
    is_top_k = np.ones(len(vertex_idx), dtype=bool)
    is_top_k[k:] = vertex_idx[k:] != vertex_idx[:-k]
    top_keys = rank_keys[is_top_k]
    return pa.record_batch(
        {
            "vertex": vertices[vertex_idx[is_top_k]],
            "candidate": candidates[top_keys & code_mask],
            "common": max_common - (top_keys >> code_bits) % max_common,
        }
    )


def top_k_non_neighbors(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Find the top ``k`` per vertex from rows ``vertex, mask, is_own, packed`` sorted by vertex.

    Yields ``vertex, candidate, common``, where ``common`` counts the lists containing the candidate
    plus the bits set in both masks. Neighbours in the vertex's own list are excluded.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _LISTS_PER_BATCH):
            lists = pa.Table.from_batches(
                [*buffered, batch.slice(start, _LISTS_PER_BATCH)]
            )
            vertices = lists["vertex"].to_numpy()
            last_vertex_start = np.searchsorted(vertices, vertices[-1])
            if last_vertex_start:
                yield _top_k_for_complete_vertices(lists.slice(0, last_vertex_start), k)
            buffered = lists.slice(last_vertex_start).to_batches()
    if buffered:
        yield _top_k_for_complete_vertices(pa.Table.from_batches(buffered), k)
