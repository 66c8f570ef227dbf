"""Stored tables under duplicate, out-of-order, failed and concurrent loads."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error

import tallymesh as tm
from tallymesh.plans.combining import sum_by_key
from tallymesh.storage import store
from tallymesh.storage.frequency_table import FrequencyTable
from tallymesh.storage.graph_table import GraphTable
from tallymesh.storage.store import ChangeSet, Store, Table
from tests import naive, samples
from tests.helpers import timestamp_at, frame, item_frame, rows

SUM_TABLE = Table("sum", "item long", partial(sum_by_key, ()))
LOG_TABLE = Table("log", "item long")


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    valid_df = item_frame(spark, [1])
    failing_df = valid_df.select(
        raise_error("executor lost").cast("long").alias("item")
    )
    writer = Store(spark, str(tmp_path), {})
    writer.commit(
        ChangeSet(add={SUM_TABLE: valid_df, LOG_TABLE: valid_df}, facts={"step": 1})
    )
    with pytest.raises(Exception, match="executor lost"):
        writer.commit(
            ChangeSet(
                add={SUM_TABLE: valid_df, LOG_TABLE: failing_df}, facts={"step": 2}
            )
        )
    for reader in (writer, Store(spark, str(tmp_path))):
        assert rows(reader.read(SUM_TABLE)) == rows(reader.read(LOG_TABLE)) == [(1,)]
        assert reader.facts == {"step": 1}


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer, second_writer = (Store(spark, str(tmp_path), {}) for _ in range(2))
    first_writer.commit(ChangeSet(facts={"writer": 1}))
    with pytest.raises(FileExistsError):
        second_writer.commit(ChangeSet(facts={"writer": 2}))
    assert Store(spark, str(tmp_path)).facts == {"writer": 1}


def test_store_deletes_only_its_own_obsolete_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RETAINED_VERSIONS", 0)
    Store(spark, str(tmp_path), {}).commit(
        ChangeSet(add={SUM_TABLE: item_frame(spark, [100])})
    )
    preexisting_parts = set(tmp_path.glob("tables/*"))
    writer = Store(spark, str(tmp_path), {})
    for item in range(1, 11):
        writer.commit(ChangeSet(add={SUM_TABLE: item_frame(spark, [item])}))
    assert rows(Store(spark, str(tmp_path)).read(SUM_TABLE)) == [(155,)]
    assert rows(writer.read_unmerged(SUM_TABLE)) == [(10,), (17,), (128,)]
    remaining_parts = set(tmp_path.glob("tables/*"))
    assert preexisting_parts < remaining_parts and len(remaining_parts) == 4


def test_frequency_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    loads = {
        "monday": [(7, timestamp_at(1)), (7, timestamp_at(2)), (None, timestamp_at())],
        "tuesday": [(7, timestamp_at(9)), (8, timestamp_at(8))],
    }
    for load_id in ("tuesday", "monday", "tuesday"):
        load_df = frame(spark, loads[load_id], "item long, time timestamp")
        applied = FrequencyTable(spark, str(tmp_path)).upsert(load_id, load_df, "time")
    table = FrequencyTable(spark, str(tmp_path))
    assert not applied and table.store.loads == ["tuesday", "monday"]
    assert rows(table.read()) == [
        (7, 3, timestamp_at(1), timestamp_at(9)),
        (8, 1, timestamp_at(8), timestamp_at(8)),
    ]
    with pytest.raises(ValueError, match="settings"):
        FrequencyTable(spark, str(tmp_path), {"port": "int"})


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tmp_path):
    table = GraphTable(spark, str(tmp_path))
    table.start_from(frame(spark, [(1, 2), (2, 3), (3, 2)]))
    newer_changes = [
        (1, 2, 1, False, timestamp_at(5), timestamp_at()),
        (2, 4, 5, True, timestamp_at(5), timestamp_at()),
    ]
    late_changes = [
        (0, 1, 2, True, timestamp_at(5), timestamp_at()),
        (9, 5, 4, False, timestamp_at(4), timestamp_at()),
    ]
    invalid_changes = [
        (7, 6, 6, True, timestamp_at(), timestamp_at()),
        (8, 1, 3, None, timestamp_at(), timestamp_at()),
    ]
    for load_id, changes in {
        "newer": newer_changes,
        "late": late_changes + invalid_changes,
        "again": late_changes + invalid_changes,
    }.items():
        assert table.merge(load_id, frame(spark, changes, "edge_changes"))
    assert not table.merge("late", frame(spark, late_changes, "edge_changes"))
    assert not table.start_from(frame(spark, [(8, 9)]))
    assert rows(table.edges()) == [(2, 3, None), (4, 5, timestamp_at(5))]
    assert rows(table.quarantine()) == invalid_changes


def test_sketch_round_trip_preserves_hashing_and_item_count(spark, tmp_path):
    coefficients_df = frame(
        spark, samples.standard_tables()["sketch_hashes"], "sketch_hashes"
    )
    hashing = tm.AffineHashing.from_table(coefficients_df, width=8)
    sketch = tm.count_sketch(item_frame(spark, [1, 1, 2]), hashing)
    tm.save_sketches(sketch, str(tmp_path))
    loaded = tm.load_sketches(spark, str(tmp_path))
    assert loaded.hashing == sketch.hashing
    assert rows(loaded.counters()) == rows(sketch.counters())
    assert rows(loaded.item_counts()) == [(3,)]
    assert Store(spark, str(tmp_path)).facts == {"total_items": 3}
    with pytest.raises(FileNotFoundError):
        tm.load_sketches(spark, str(tmp_path / "nothing"))


def test_saving_existing_day_overwrites_only_that_day(spark, tmp_path):
    hashing = tm.SeededHashing(3, 16)
    path = str(tmp_path)

    def save_daily_sketches(records, hashing=hashing):
        items_df = frame(spark, records, "day int, item long")
        tm.save_sketches(tm.count_sketch(items_df, hashing, ["day"]), path)

    for records in ([(1, 10), (2, 20), (2, 21)], [(2, 22), (3, 30)], [(3, 31)]):
        save_daily_sketches(records)
    merged = tm.load_sketches(spark, path).rollup()
    assert (
        rows(merged.counters())
        == naive.Sketch(Counter([10, 22, 31]), hashing).counters()
    )
    assert rows(tm.load_sketches(spark, path, col("day") > 1).item_counts()) == [
        (2, 1),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="settings"):
        save_daily_sketches([(4, 40)], tm.SeededHashing(3, 32))
