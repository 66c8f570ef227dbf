"""Results must not change when they are recomputed after executor loss."""

import pytest

import tallymesh as tm
from tests import samples
from tests.helpers import frame


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs, as Spark does when executors are lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "analysis", [tm.adjacency, tm.edge_support, tm.triangle_communities]
)
def test_recomputing_lost_shuffle_output_gives_same_result(strained, analysis):
    result_df = analysis(frame(strained, samples.dirty_graph()))
    expected = sorted(result_df.collect())
    simulate_executor_loss(strained)
    assert sorted(result_df.collect()) == expected
    assert not strained.sparkContext._jsc.getPersistentRDDs()
