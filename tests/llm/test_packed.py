"""Test serialization and aggregation of key-value packets across bucket counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymesh.llm import packed


@pytest.mark.parametrize("lengths", [[], [1], [500], [1, 47, 48, 2, 900, 1]])
@pytest.mark.parametrize("width", [1, 3])
def test_pack_unpack_round_trips_short_and_long_parts(lengths, width):
    values = np.random.default_rng(0).normal(size=(width, sum(lengths))).T
    packed_parts = packed.pack_parts(values, np.array(lengths, np.int64))
    column = pa.chunked_array([packed_parts[:1], packed_parts[1:]])
    unpacked_values, unpacked_lengths = packed.unpack_parts(column, np.float64, width)
    assert unpacked_lengths.tolist() == lengths
    assert np.array_equal(unpacked_values, values)


@pytest.mark.parametrize("buckets", [1, 20, 1 << 24])
def test_sums_are_independent_of_bucket_count(buckets):
    rng = np.random.default_rng(1)
    boundary_keys = np.array([0, 2**64 - 1], np.uint64)
    key_pool = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    expected, packet_tables = Counter(), []
    for block in range(3):
        keys, counts = np.unique(
            np.append(rng.choice(key_pool, 1500), boundary_keys), return_counts=True
        )
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
        packet_tables.append(packed.build_packets(block, keys, buckets, counts))
    keys, sums = packed.sum_packets(pa.concat_tables(packet_tables), np.int64, 1)
    assert dict(zip(keys.tolist(), sums[:, 0].tolist())) == expected
