"""Peak memory usage of the peeling kernel on a single block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallymesh.functions import kernels


def test_peel_peak_memory_is_under_three_times_block_size():
    edge_ids = np.random.default_rng(0).integers(0, 50_000, (3, 300_000))
    groups = pa.table(dict(zip("abc", edge_ids)))
    members, counts = np.unique(edge_ids, return_counts=True)
    bounds = pa.table(
        {"member": members, **dict.fromkeys(["level", "support", "groups"], counts)}
    )
    tracemalloc.start()
    try:
        remaining = kernels.peel(groups, "abc", bounds, 1, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert remaining["groups"].to_pylist() == counts.tolist()
    assert peak_bytes < 3 * edge_ids.nbytes
