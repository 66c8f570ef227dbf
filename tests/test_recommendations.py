"""Link recommendations are exact and avoid shuffling one row per two-hop path."""

from collections import Counter

import pyarrow as pa
import pytest

import tallymesh as tm
from tallymesh.arguments import LONG_MAX, LONG_MIN
from tallymesh.functions import neighbor_lists
from tallymesh.plans import limits
from tests import naive, samples
from tests.helpers import frame, rows
from tests.metrics import plan_metrics


def reference_top_links(records, k):
    adjacency = naive.neighbors(naive.canonicalize_edges(records))
    for vertex, neighbors in adjacency.items():
        path_counts = Counter(
            candidate
            for mid in neighbors
            for candidate in adjacency[mid] - neighbors - {vertex}
        )
        ranked = sorted(
            path_counts, key=lambda candidate: (-path_counts[candidate], candidate)
        )[:k]
        yield from (
            (vertex, candidate, rank, path_counts[candidate])
            for rank, candidate in enumerate(ranked, 1)
        )


def test_packed_lists_preserve_extreme_ids_and_masks():
    lists = [
        [(5, 0)],
        [(LONG_MIN, 1 << 61), (LONG_MAX, 0)],
        [(-1, 127), (0, 128), (300, 3)],
    ]
    element_type = pa.struct({"id": pa.int64(), "mask": pa.int64()})
    packed = neighbor_lists.pack(pa.array(lists, pa.list_(element_type)))
    lengths, ids, masks = neighbor_lists.unpack(packed[1:])
    assert list(lengths) == [2, 3]
    assert list(zip(ids, masks)) == lists[1] + lists[2]


@pytest.mark.parametrize("hot_key_rows", [50_000, 20_000])
def test_paths_through_many_high_degree_vertices_are_not_shuffled(spark, hot_key_rows):
    session = spark.newSession()
    session.conf.set(limits.HOT_KEY_ROWS, hot_key_rows)
    records = [(-hub, 100 * hub + leaf) for hub in range(1, 71) for leaf in range(270)]
    records += [(-hub, 0) for hub in range(1, 71)] + samples.EXTREME_TRIANGLE
    records += samples.clique(range(7200, 7345))
    recommendations_df = tm.link_recommendations(frame(session, records), k=3)
    assert rows(recommendations_df) == sorted(reference_top_links(records, 3))
    assert max(plan_metrics(recommendations_df, "shuffleRecordsWritten")) < 450_000
