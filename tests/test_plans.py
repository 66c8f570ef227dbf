"""Physical plans: scans, shuffles, broadcasts and snapshot cleanup."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

import tallymesh as tm
from tallymesh.plans import scratch
from tallymesh.plans.ranking import with_row_number, top_k_per_group
from tallymesh.plans.scratch import Sized, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join
from tallymesh.queries import frequencies, sketches
from tests import samples
from tests.helpers import final_plan, frame, rows


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def skewed_rows(session):
    """Return 3000 rows where a third have key 0 and the rest have unique keys."""
    return session.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def test_range_filter_and_projection_are_pushed_down(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = final_plan(frequencies.filter_range(spark, data_dir))
    assert "GreaterThanOrEqual(item,100), LessThanOrEqual(item,50000)" in plan
    assert "sent_at" not in plan and "Exchange" not in plan


def test_daily_top_items_applies_group_limit_before_shuffle(spark, data_dir):
    plan = final_plan(frequencies.daily_top_items(spark, data_dir))
    assert "row_number(), 10, Partial" in plan


def test_point_queries_reuse_one_broadcast_without_shuffle(spark, data_dir):
    plan = final_plan(sketches.probe_frequency_estimates(spark, data_dir))
    assert plan.count("+- BroadcastExchange") == 1
    assert "hashpartitioning" not in plan and "item_arrivals" not in plan


def test_sketch_over_size_limit_is_not_broadcast(strained):
    items_df = strained.range(50).toDF("item")
    sketch = tm.count_sketch(items_df, tm.SeededHashing(3, 8))
    assert "Broadcast" not in final_plan(tm.estimate_frequencies(sketch, items_df))


def test_neighbor_arrays_are_broadcast_when_small_and_salted_otherwise(spark, strained):
    skewed_edges = samples.dirty_graph()
    broadcast_plan, salted_plan = (
        final_plan(tm.count_triangles(frame(s, skewed_edges)))
        for s in (spark, strained)
    )
    assert (
        "BroadcastHashJoin [mid" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert re.search(r"SortMergeJoin \[mid#\w+, _salt", salted_plan)
    assert not re.search("Cartesian|NestedLoop|Python", broadcast_plan + salted_plan)


def test_skew_profile_of_three_columns_scans_table_once(spark, data_dir):
    assert final_plan(sketches.key_skew_profile(spark, data_dir)).count("FileScan") == 1


def test_hot_key_is_salted_across_many_join_keys(strained):
    skewed_df = skewed_rows(strained)
    hot_keys = HotKeys.of(skewed_df, ["key"])
    assert rows(hot_keys.table) == [(0, 32)]
    group_sizes_df = (
        hot_keys.scatter(skewed_df, ["key"], "salt").groupBy("key", "salt").count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 1000 / 16


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    skewed_df = skewed_rows(strained)
    lookup_df = strained.range(0, 900, 2).selectExpr("id key", "-id value")
    joined_df = skew_aware_join(skewed_df, Sized(lookup_df, 450), ["key"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


def test_row_numbers_follow_sort_order_for_hot_key(strained):
    skewed_df = skewed_rows(strained)
    numbered_df = with_row_number(
        skewed_df, ["key"], "id", "position", HotKeys.of(skewed_df, ["key"])
    )
    assert rows(numbered_df) == rows(
        skewed_df.selectExpr("*", "if(key = 0, id div 3 + 1, 1)")
    )


def test_top_k_items_scans_once_and_avoids_sort_aggregate(spark, data_dir):
    plan = final_plan(frequencies.top_k_items(spark, data_dir))
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan


def test_community_labelling_avoids_sort_aggregate(spark):
    communities_df = tm.triangle_communities(frame(spark, samples.clique(range(-2, 3))))
    assert "SortAggregate" not in final_plan(communities_df)
    assert {row[2:] for row in rows(communities_df)} == {(-2, -1, 10)}


@pytest.mark.parametrize(
    "query", [sketches.sketch_hub_vertices, sketches.sketch_frequency_changes]
)
def test_rows_are_filtered_by_estimate_before_shuffle(spark, data_dir, query):
    pre_shuffle_plan = final_plan(query(spark, data_dir)).split(
        "Exchange hashpartitioning"
    )[-1]
    assert re.search(r"(Filter|BroadcastHashJoin).*sort_array", pre_shuffle_plan)
    assert re.search("FileScan parquet \\[(src|item)#", pre_shuffle_plan)


def test_top_k_supports_different_k_per_group(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 2 AS key", "if(id % 2 = 0, 2, 1000) AS k"
    )
    top_k_df = top_k_per_group(df, ["key"], [desc("id")], col("k"), "rank")
    assert rows(top_k_df.groupBy("key").agg(F.min("id"), F.max("rank"))) == [
        (0, 96, 2),
        (1, 1, 50),
    ]


def test_snapshots_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_DIR, spark.sparkContext.getCheckpointDir()
    )
    with tm.temporary_snapshots():
        temp_snapshot = snapshot(spark.range(5), highest=F.max("id"))
        snapshot_dir = Path(urlparse(temp_snapshot.folder.path).path)
        assert (temp_snapshot.rows, temp_snapshot.stats["highest"]) == (5, 4)
        assert snapshot_dir.exists() and snapshot_dir.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not snapshot_dir.exists()


def test_retained_snapshot_moves_to_enclosing_scope(spark):
    with tm.temporary_snapshots():
        with tm.temporary_snapshots() as inner_scope:
            retained_snapshot = inner_scope.keep(snapshot(spark.range(5)))
        assert retained_snapshot.frame.count() == 5
    assert not Path(urlparse(retained_snapshot.folder.path).path).exists()


def test_checkpoint_dir_is_required_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_folder(spark, "anything")


def test_results_are_written_to_configured_output_dir(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(scratch.OUTPUT_DIR, str(tmp_path))
    sketches.sketch_range_counts(session, data_dir)
    assert list(tmp_path.glob("range-summaries-*/*.parquet"))
