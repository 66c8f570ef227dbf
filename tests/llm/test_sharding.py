"""Test rendezvous sharding: weighted distribution, minimal reassignment and slot numbering."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallymesh.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows


def collect_shard_assignments(spark, *shard_configs):
    return (
        spark.range(20_000)
        .select(*(shard_for_key("id", shards) for shards in shard_configs))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, {3: 1, 10: 2.5, 11: 6.5})
    )
    assert {
        shard: size / 20_000 for shard, size in shard_sizes.items()
    } == pytest.approx({3: 0.1, 10: 0.25, 11: 0.65}, abs=0.012)


def test_resharding_moves_only_affected_records(spark):
    equal_weights = dict.fromkeys(range(16), 1)
    weights_without_shard_5 = {shard: 1 for shard in equal_weights if shard != 5}
    rows = collect_shard_assignments(
        spark, 16, 17, weights_without_shard_5, equal_weights | {2: 3}
    )
    assert all(after_add in (original, 16) for original, after_add, _, _ in rows)
    assert sum(after_add == 16 for _, after_add, _, _ in rows) == pytest.approx(
        20_000 / 17, rel=0.1
    )
    assert all(
        (after_remove != original) == (original == 5)
        for original, _, after_remove, _ in rows
    )
    assert all(
        after_reweight in (original, 2) for original, _, _, after_reweight in rows
    )


def test_slots_are_contiguous_and_independent_of_partitioning(any_session):
    rows = [(i, f"text {i}") for i in range(300)] + [
        (None, f"hot {i}") for i in range(200)
    ]
    docs_df = documents(any_session, [*rows, *EDGE_CASE_ROWS, (7, "long " * 200_000)])
    result = assign_shards(docs_df, 4).collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert len(result) == docs_df.count()
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())
    assert {row.draw for row in result} == {"extra"}
    assert normalize_rows(
        assign_shards(docs_df.repartition(7), 4).collect()
    ) == normalize_rows(result)


def test_plan_has_no_python_udfs_or_single_partition_exchange(spark):
    plan = (
        assign_shards(spark.range(9).toDF("doc_id"), 16)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 2, "id"), str(tmp_path / "shards"), 100
    )
    slots_per_file = [
        pq.read_table(p)["slot"].to_pylist()
        for p in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in slots_per_file
    )
    assert all(slots[0] % 100 == 0 for slots in slots_per_file)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), 16).count() == 0
    for shards in (0, {}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="shards"):
            shard_for_key("doc_id", shards)
