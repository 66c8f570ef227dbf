"""Triangle counting on graphs that are too large to broadcast."""

import random
from math import comb

import tallymesh as tm
from tallymesh.plans import limits
from tests import naive, samples
from tests.helpers import frame, rows
from tests.metrics import plan_metrics


def test_paths_are_shuffled_in_few_compact_batches(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_ROWS, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    vertices = random.Random(0).sample(range(1_000_000), 200)
    counts_df = tm.count_triangles(frame(session, samples.clique(vertices)))
    assert rows(counts_df) == [(200, comb(200, 2), comb(200, 3))]
    assert sum(plan_metrics(counts_df, "shuffleRecordsWritten")) < 1000
    assert sum(plan_metrics(counts_df, "dataSize")) < 3 * comb(200, 3)


def test_path_batches_preserve_ids_of_any_bit_width(strained, monkeypatch):
    monkeypatch.setattr("tallymesh.operators.triangles._FEW_PATHS", 0)
    rng = random.Random(1)
    ids = [rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64)]
    records = [tuple(rng.sample(ids, 2)) for _ in range(600)] + samples.EXTREME_TRIANGLE
    edges = naive.canonicalize_edges(records)
    expected = (len(naive.neighbors(edges)), len(edges), len(naive.triangles(edges)))
    assert rows(tm.count_triangles(frame(strained, records))) == [expected]
