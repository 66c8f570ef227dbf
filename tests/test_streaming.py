"""Streaming jobs under restarts, crashes and micro-batch boundary edge cases."""

import time
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest

import tallymesh as tm
from tallymesh.sources.archives import split_loads_by_time
from tallymesh.streaming.counts import (
    DeduplicatedFrequenciesJob,
    FrequenciesJob,
    ItemCountsJob,
)
from tallymesh.streaming.job import run_stream
from tallymesh.streaming.sketches import CountSketchJob, HeavyHittersJob, RunningF2Job
from tallymesh.streaming.triangles import TriangleCountJob, TriangleEstimateJob
from tests import naive, samples
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    consume_all,
    crash_after_commit,
    frame,
    item_frame,
    replay_loads,
    rows,
)

HASHING = tm.SeededHashing(depth=3, width=8)
LOADS = [[(1, 5), (2, 5), (3, 50)], [(2, 5), (4, 6)]]


@pytest.mark.parametrize(
    "job_type, settings, read, expected",
    [
        (ItemCountsJob, (0, 9), ItemCountsJob.counts, [(5, 4)]),
        (FrequenciesJob, (0, 9), FrequenciesJob.frequencies, [(5, 3), (6, 1)]),
        (
            DeduplicatedFrequenciesJob,
            ("arrival_id",),
            DeduplicatedFrequenciesJob.frequencies,
            [(5, 2), (6, 1), (50, 1)],
        ),
        (
            CountSketchJob,
            (0, 9, HASHING),
            lambda job: job.sketch().counters(),
            naive.Sketch({5: 3, 6: 1}, HASHING).counters(),
        ),
    ],
)
def test_redelivered_batch_is_counted_exactly_once(
    spark, tmp_path, job_type, settings, read, expected
):
    def reopen_job():
        return job_type(spark, str(tmp_path), *settings)

    streams = replay_loads(
        frame(spark, load, "arrival_id long, item long") for load in LOADS
    )
    crash_after_commit(reopen_job(), next(streams))
    reopen_job().consume(next(streams))
    assert rows(read(reopen_job())) == expected


def test_timeout_waits_for_running_batch(spark, tmp_path, monkeypatch):
    fake_clock = SimpleNamespace(monotonic=lambda: 0)
    monkeypatch.setattr("tallymesh.streaming.job.time", fake_clock)

    class OverrunningJob(ItemCountsJob):
        def update(self, batch):
            fake_clock.monotonic = lambda: 100
            time.sleep(1)
            return super().update(batch)

    streams = replay_loads([item_frame(spark, [1, 20])])
    job = OverrunningJob(spark, str(tmp_path), 0, 9)
    assert rows(
        job.consume(next(streams), interval="1 second", timeout=10).counts()
    ) == [(2, 1)]


def test_resuming_state_without_checkpoint_fails(spark, tmp_path):
    job = FrequenciesJob(spark, str(tmp_path), 0, 9)
    job.process_batch(frame(spark, [(1, 1)], "item long, freq long"), batch_id=0)
    streams = replay_loads([item_frame(spark, [1])])
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.consume(next(streams))


@pytest.mark.parametrize("files", [1, 3])
def test_archive_is_read_in_place_in_bounded_batches_and_resumes(
    spark, tmp_path, files
):
    spark.range(0, 900, numPartitions=files).toDF("item").write.parquet(
        str(tmp_path / "items")
    )
    archive = tm.Archive.in_file_order(
        spark.read.parquet(str(tmp_path / "items")), batch_rows=200
    )
    batch_sizes = []

    class SpyJob(ItemCountsJob):
        def update(self, batch):
            assert all(f"{tmp_path}/items/" in path for path in batch.inputFiles())
            batch_sizes.append(batch.count())
            return super().update(batch)

    def reopen_job():
        return SpyJob(spark, str(tmp_path / "state"), 0, 9)

    assert rows(reopen_job().consume(archive.first(1)).counts()) == [(180, 10)]
    crash_after_commit(reopen_job(), archive)
    assert rows(reopen_job().consume(archive).counts()) == [(900, 10)]
    assert batch_sizes == [180] * 5


def test_batches_stay_balanced_with_outlier_timestamp_and_burst(spark, tmp_path):
    timestamps = (
        [timestamp_at(0)] * 70
        + [timestamp_at(n) for n in range(29)]
        + [timestamp_at(days=9000)]
    )
    events_df = frame(
        spark,
        [(n, timestamp, 1) for n, timestamp in enumerate(timestamps)],
        "id long, at timestamp, item long",
    )
    job = ItemCountsJob(spark, str(tmp_path), 0, 9)
    assert rows(job.consume(tm.Archive(events_df, ["at", "id"]).first(1)).counts()) == [
        (50, 50)
    ]
    assert [
        load_df.count()
        for load_df in split_loads_by_time(events_df.filter("id >= 70"), "at").values()
    ] == [14, 16]


def test_streaming_aggregations_work_with_spark_state_store(spark, tmp_path):
    aggregations = {
        "counts": lambda df: tm.stream_item_counts(df, 0, 9),
        "frequencies": lambda df: tm.stream_frequencies(df, 0, 9),
        "sketch": lambda df: tm.stream_count_sketch(df, 0, 9, HASHING),
    }
    outputs = []
    for stream in replay_loads(
        [item_frame(spark, [5, 5, 50]), item_frame(spark, [5, 6])]
    ):
        for name, aggregate in aggregations.items():
            writer = aggregate(stream).writeStream.outputMode("complete")
            sink = writer.foreachBatch(
                lambda batch_df, _: outputs.append(rows(batch_df))
            )
            run_stream(sink, str(tmp_path / name))
    assert outputs[3:] == [
        rows(aggregate(item_frame(spark, [5, 5, 50, 5, 6])))
        for aggregate in aggregations.values()
    ]


def test_loads_align_to_day_boundaries_and_cover_all_rows(spark):
    events_df = frame(
        spark,
        [(timestamp_at(hours=hours),) for hours in (5, 23, 24, 47, 71)],
        "time timestamp",
    )
    loads = split_loads_by_time(events_df, "time", loads=9, unit=timedelta(days=1))
    assert [load_df.count() for load_df in loads.values()] == [2, 2, 1]
    assert next(iter(loads)) == "2025-03-03T00:00:00+00:00/2025-03-04T00:00:00+00:00"
    with pytest.raises(ValueError, match="no time"):
        split_loads_by_time(frame(spark, [(None,)], "time timestamp"), "time")


def test_heavy_hitters_are_found_in_any_arrival_order_with_bounded_candidates(
    spark, tmp_path
):
    # Item 1 arrives early, item 2 late, and item 3 is never a batch's most frequent. Half the rows are noise.
    batches = [[1] * 130, [4] * 45, [2] * 130]
    job = HeavyHittersJob(spark, str(tmp_path), tm.SeededHashing(5, 300), min_share=0.1)
    for batch_id, batch in enumerate(batches):
        batch += [3] * 44 + list(
            range(1000 * (batch_id + 1), 1000 * (batch_id + 1) + 150)
        )
        job.process_batch(item_frame(spark, batch), batch_id)
        assert job.candidates().count() <= 20
    freqs = Counter(item for batch in batches for item in batch)
    heavy_hitters = rows(job.heavy_hitters())
    assert [item for item, _, _ in heavy_hitters] == [1, 2, 3]
    for item, estimate, total in heavy_hitters:
        assert total == freqs.total() and abs(estimate - freqs[item]) <= 0.04 * total


def test_batch_time_may_span_micro_batches_but_must_not_decrease(spark, tmp_path):
    job = RunningF2Job(spark, str(tmp_path), 0, 9, HASHING)
    batches = [
        [(timestamp_at(0), 1), (timestamp_at(1), 2)],
        [(timestamp_at(1), 1), (timestamp_at(2), 99)],
        [(timestamp_at(0), 1)],
    ]
    first_df, second_df, late_df = (
        frame(spark, batch, "batch_time timestamp, item long") for batch in batches
    )
    job.process_batch(first_df, 0)
    job.process_batch(second_df, 1)
    expected_f2 = naive.Sketch({1: 2, 2: 1}, HASHING).f2()
    assert_rows_equal(
        job.history(), [(timestamp_at(0), 1, 1.0), (timestamp_at(1), 3, expected_f2)]
    )
    with pytest.raises(ValueError, match="time order"):
        job.process_batch(late_df, 2)


def test_triangle_counts_are_published_after_every_batch(spark, tmp_path):
    loads = [
        [
            (1, 0, 1, False, timestamp_at(9), timestamp_at()),
            (2, 3, 4, True, timestamp_at(9), timestamp_at()),
        ],
        [
            (3, 1, 0, True, timestamp_at(8), timestamp_at()),
            (4, 4, 2, True, timestamp_at(8), timestamp_at()),
            (5, 3, 4, False, timestamp_at(), timestamp_at()),
        ],
    ]
    streams = replay_loads(frame(spark, load, "edge_changes") for load in loads)
    initial_edges_df = frame(spark, samples.clique(range(4)))
    crash_after_commit(
        TriangleCountJob(spark, str(tmp_path)).start_from(initial_edges_df),
        next(streams),
    )
    job = (
        TriangleCountJob(spark, str(tmp_path))
        .start_from(initial_edges_df)
        .consume(next(streams))
    )
    assert rows(job.history()) == [(1, 6, 4), (2, 6, 2), (3, 7, 3)]
    assert job.edges().count() == 7


def test_small_batch_reads_only_buckets_of_its_vertices(spark, tmp_path):
    job = TriangleCountJob(spark, str(tmp_path), buckets=16)
    job.start_from(frame(spark, samples.band_graph(range(300), reach=2)))
    affected_buckets = {
        f"bucket={n}"
        for (n,) in rows(spark.range(10, 12).selectExpr("pmod(xxhash64(id), 16)"))
    }
    unaffected_files = [
        path
        for path in tmp_path.glob("tables/*/bucket=*/*.parquet")
        if path.parent.name not in affected_buckets
    ]
    for path in unaffected_files:
        path.write_text("made up for the test: reading this file fails")
    job.process_batch(
        frame(
            spark, [(1, 10, 11, False, timestamp_at(), timestamp_at())], "edge_changes"
        ),
        0,
    )
    assert len(unaffected_files) >= 14 and rows(job.counts()) == [(596, 296)]


def test_triangle_estimate_stores_only_sampled_edges(spark, tmp_path):
    records = samples.random_records(25, 400, seed=0)
    job = TriangleEstimateJob(spark, str(tmp_path), tm.RandomColoring(3), runs=2)
    consume_all(
        job, replay_loads([frame(spark, records[:250]), frame(spark, records[250:])])
    )
    first_batch_edges = naive.canonicalize_edges(records[:250])
    all_edges = naive.canonicalize_edges(records)
    assert rows(job.history()) == [
        (1, 250, naive.median(naive.color_estimates(first_batch_edges, 3, 2))),
        (2, 400, naive.median(naive.color_estimates(all_edges, 3, 2))),
    ]
    expected_edges = naive.monochromatic_edges(
        all_edges, 3, 0
    ) | naive.monochromatic_edges(all_edges, 3, 1)
    assert rows(job.sampled_edges()) == sorted(expected_edges)
