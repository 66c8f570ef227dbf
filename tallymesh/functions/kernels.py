"""NumPy kernels for connected components and peeling, run on bounded chunks of shuffled data."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows processed per chunk, to limit the size of temporary arrays.
_ENCODE_CHUNK_ROWS = 1 << 16


def _iter_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _dictionary_encode(table: pa.Table, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted dictionary shared by ``columns`` and one row of codes per column.

    Columns are encoded in chunks, so only the 32-bit codes are fully materialized.
    """
    dictionary = reduce(
        _sorted_union,
        (table[name].to_numpy() for name in columns),
        np.empty(0, np.int64),
    )
    codes = np.empty((len(columns), len(table)), np.int32)
    for column_codes, name in zip(codes, columns):
        for start in range(0, len(table), _ENCODE_CHUNK_ROWS):
            values = table[name].slice(start, _ENCODE_CHUNK_ROWS).to_numpy()
            order = np.argsort(values)
            column_codes[start + order] = np.searchsorted(dictionary, values[order])
    return dictionary, codes


def _sorted_union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    values = np.concatenate([one, other])
    values.sort()
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def find_local_roots(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Map edges ``a, b, a_rank, b_rank`` to ``node, root`` in chunks of about ``rows`` edges.

    A node's root is the lowest-ranked node in its connected component within the chunk.
    """
    return map(_find_roots, _iter_chunks(batches, rows))


def _find_roots(links: pa.Table) -> pa.RecordBatch:
    ranks, endpoints = _dictionary_encode(links, "a_rank", "b_rank")
    nodes = np.empty_like(ranks)
    nodes[endpoints[0]] = links["a"].to_numpy()
    nodes[endpoints[1]] = links["b"].to_numpy()
    parent = np.arange(len(nodes), dtype=np.int32)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def peel(
    groups: pa.Table,
    member_cols: Sequence[str],
    bounds: pa.Table,
    min_level: int,
    max_level: int,
) -> pa.Table:
    """Peel a block's members in ascending order of support and return ``member, floor, groups``.

    ``bounds`` gives each ``member`` an upper bound on its ``level``, its global ``support``, and
    this block's share of it as ``groups``, in one or more rows. Unlisted members count as removed.
    Groups removed below ``min_level`` are omitted, and peeling stops at ``max_level``.
    """
    member_ids, group_members = _dictionary_encode(groups, *member_cols)
    groups_by_member = np.argsort(group_members, axis=None).astype(np.int32)
    groups_by_member %= len(groups)
    degrees = sum(np.bincount(row, minlength=len(member_ids)) for row in group_members)
    end_offsets = np.cumsum(degrees)

    bound_indices = np.searchsorted(member_ids, bounds["member"].to_numpy())
    upper_bounds = np.zeros_like(member_ids)
    support = degrees.copy()
    upper_bounds[bound_indices] = bounds["level"].to_numpy()
    support[bound_indices] += bounds["support"].to_numpy()
    np.subtract.at(support, bound_indices, bounds["groups"].to_numpy())

    group_levels = np.full(len(groups), max_level)
    is_removed = np.zeros(len(member_ids), dtype=bool)
    while (active := np.flatnonzero(~is_removed)).size:
        capped_support = np.minimum(support[active], upper_bounds[active])
        level = max(capped_support.min(), min_level - 1)
        if level >= max_level:
            break
        frontier = active[capped_support <= level]
        while frontier.size:
            is_removed[frontier] = True
            next_frontier = []
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(degrees[frontier]) // _ENCODE_CHUNK_ROWS)
                )
                + 1
            )
            for chunk in np.split(frontier, split_points):
                lengths = degrees[chunk]
                starts = np.repeat(end_offsets[chunk] - np.cumsum(lengths), lengths)
                incident_groups = groups_by_member[starts + np.arange(len(starts))]
                removed_groups = np.unique(
                    incident_groups[group_levels[incident_groups] == max_level]
                )
                group_levels[removed_groups] = level
                affected, decrements = np.unique(
                    group_members[:, removed_groups], return_counts=True
                )
                support[affected] -= decrements
                next_frontier.append(
                    affected[(support[affected] <= level) & ~is_removed[affected]]
                )
                is_removed[next_frontier[-1]] = True
            frontier = np.concatenate(next_frontier)

    is_counted = group_levels >= min_level
    if min_level == max_level:
        counts = sum(
            np.bincount(row[is_counted], minlength=len(member_ids))
            for row in group_members
        )
        remaining = np.flatnonzero(counts)
        level = np.full(len(remaining), max_level)
        return pa.table(
            {
                "member": member_ids[remaining],
                "floor": level,
                "groups": counts[remaining],
            }
        )
    stride = group_levels.max(where=group_levels < max_level, initial=0) + 2
    packed_keys = group_members[:, is_counted] * stride + np.minimum(
        group_levels[is_counted], stride - 1
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    level = np.where(
        packed_keys % stride == stride - 1, max_level, packed_keys % stride
    )
    return pa.table(
        {"member": member_ids[packed_keys // stride], "floor": level, "groups": counts}
    )
