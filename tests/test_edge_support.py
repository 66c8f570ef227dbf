"""Partition sizing for the per-edge triangle count aggregation."""

import tallymesh as tm
from tallymesh.plans import limits
from tests import samples
from tests.helpers import frame, rows


def test_edges_per_partition_are_bounded(spark):
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS, 100)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    support_df = tm.edge_support(frame(session, samples.clique(range(50))))
    assert rows(support_df) == [
        (*edge, 48, 1.0) for edge in sorted(samples.clique(range(50)))
    ]
    partition_sizes_df = (
        support_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows(partition_sizes_df)) <= 150
