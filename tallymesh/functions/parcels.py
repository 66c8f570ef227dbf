"""Compressed batches of wedges (two-edge paths), keyed by the block that may hold a closing edge.

Each batch, or parcel, stores vertices ``mids``, each with an ascending list of opposite endpoints.
The lists are delta-encoded as ``lengths``, initial values (``firsts``) and deltas (``gaps``).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from tallymesh.functions.wedges import count_matches, slices_by_weight, concat_ranges

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "block int, lists long, paths long, "
    "mids array<binary>, lengths array<binary>, firsts array<binary>, gaps array<binary>"
)
_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "lists": pa.int64(), "paths": pa.int64()}
    | dict.fromkeys(["mids", "lengths", "firsts", "gaps"], pa.list_(pa.binary()))
)


def _compress(values: np.ndarray) -> list[bytes]:
    """Compress each byte plane with zstd, least significant first, omitting unused high planes."""
    byte_width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
    planes = (
        values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]


def _decompress(planes: list[bytes], count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = np.frombuffer(
            pa.decompress(plane, count, "zstd"), np.uint8
        )
    return values.view("<i8").ravel()


def pack_paths(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack each of a row's ``targets`` with all later ones, keyed by its entry in ``blocks``."""
    for batch in batches:
        degrees = batch["targets"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slices_by_weight(degrees * (degrees - 1) // 2, rows):
            yield from _build_path_batches(batch[chunk], degrees[chunk], rows)


def _build_path_batches(
    batch: pa.RecordBatch, degrees: np.ndarray, rows: int
) -> Iterator[pa.RecordBatch]:
    targets, blocks = (
        batch[name].flatten().to_numpy() for name in ("targets", "blocks")
    )
    list_sizes = np.repeat(degrees, degrees)
    list_ends = np.repeat(np.cumsum(degrees), degrees)
    id_order = np.lexsort((targets, list_ends))
    mid_indices = np.flatnonzero(np.arange(len(targets)) + 1 < list_ends)
    for chunk in slices_by_weight(list_sizes[mid_indices], 3 * rows):
        indices_by_block = mid_indices[chunk][
            np.argsort(blocks[mid_indices[chunk]], kind="stable")
        ]
        parcels = []
        for indices in np.split(
            indices_by_block, np.flatnonzero(np.diff(blocks[indices_by_block])) + 1
        ):
            sibling_indices = id_order[
                concat_ranges(
                    list_ends[indices] - list_sizes[indices], list_sizes[indices]
                )
            ]
            endpoints = targets[
                sibling_indices.compress(
                    sibling_indices > np.repeat(indices, list_sizes[indices])
                )
            ]
            lengths = list_ends[indices] - indices - 1
            starts = np.cumsum(lengths) - lengths
            deltas = np.diff(endpoints, prepend=0)
            deltas[starts] = 0
            payload = map(
                _compress, (targets[indices], lengths, endpoints[starts], deltas)
            )
            parcels.append((blocks[indices[0]], len(indices), len(endpoints), *payload))
        yield pa.record_batch(list(map(list, zip(*parcels))), schema=_ARROW_SCHEMA)


def count_closed_paths(parcels: pa.Table, edges: pa.Table, rows: int) -> pa.Table:
    """Count wedges closed by a block's ``low, targets`` edges, returning one ``triangles`` row."""
    if not len(edges):
        return pa.table({"triangles": [0]})
    sources = pd.Index(edges["low"].to_numpy())
    adjacency_lists = edges["targets"].combine_chunks()
    codes, targets = pd.Index(adjacency_lists.flatten().to_numpy()).factorize()
    edge_keys = np.sort(
        np.repeat(
            np.arange(len(sources)) << 32, adjacency_lists.value_lengths().to_numpy()
        )
        | codes
    )

    def decode_path_keys(parcel: dict) -> np.ndarray:
        mids, lengths, first_endpoints = (
            _decompress(parcel[name], parcel["lists"])
            for name in ("mids", "lengths", "firsts")
        )
        endpoints = np.cumsum(_decompress(parcel["gaps"], parcel["paths"]))
        endpoints += np.repeat(
            first_endpoints - endpoints[np.cumsum(lengths) - lengths], lengths
        )
        # Vertices missing from this block get code -1, which makes their path keys negative.
        path_keys = np.repeat(
            sources.get_indexer(mids) << 32, lengths
        ) | targets.get_indexer(endpoints)
        return path_keys[path_keys >= 0]

    triangle_count = sum(
        count_matches(
            np.concatenate(
                [decode_path_keys(parcel) for parcel in parcels[chunk].to_pylist()]
            ),
            edge_keys,
        )
        for chunk in slices_by_weight(parcels["paths"].to_numpy(), rows)
    )
    return pa.table({"triangles": [triangle_count]})
