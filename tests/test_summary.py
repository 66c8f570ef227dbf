"""Tests for the ingestion threshold, batch cap and restarts. Malformed lines are synthetic."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

import tallymesh as tm
from tallymesh.reports import sketch
from tallymesh.sources.streams import read_line_stream
from tallymesh.streaming.summary import SummaryJob
from tests import naive
from tests.helpers import (
    timestamp_at,
    consume_all,
    crash_after_commit,
    frame,
    replay_loads,
    rows,
    write_batches,
)

HASHING = tm.SeededHashing(depth=3, width=4)
BATCHES = [[3, 1, 3, 9], [2, 3, 1], [2, 0, 5]]
LINES = [
    (10 * second + position, timestamp_at(second), str(item))
    for second, batch in enumerate(BATCHES)
    for position, item in enumerate(batch)
]


def summary(spark, state_dir, **options):
    return SummaryJob(spark, str(state_dir), 1, 5, HASHING, **options)


def loads(spark, *micro_batches):
    return replay_loads(frame(spark, lines, "item_lines") for lines in micro_batches)


@pytest.mark.parametrize(
    "threshold, ledger",
    [
        (0, []),
        (4, [(timestamp_at(0), 4, 3, 4, 3)]),
        (5, [(timestamp_at(0), 4, 3, 4, 3), (timestamp_at(1), 3, 3, 7, 6)]),
        (
            100,
            [
                (timestamp_at(0), 4, 3, 4, 3),
                (timestamp_at(1), 3, 3, 7, 6),
                (timestamp_at(2), 3, 2, 10, 8),
            ],
        ),
    ],
)
def test_batches_split_across_micro_batches_are_fully_ingested(
    spark, tmp_path, threshold, ledger
):
    job = summary(spark, tmp_path, threshold=threshold)
    consume_all(job, loads(spark, LINES[:5], LINES[5:]))
    assert rows(job.ledger()) == ledger
    freqs = Counter(
        item for batch in BATCHES[: len(ledger)] for item in batch if 1 <= item <= 5
    )
    assert rows(job.frequencies().select("item", "freq")) == sorted(freqs.items())
    assert rows(job.sketch().counters()) == naive.Sketch(freqs, HASHING).counters()
    assert job.is_finished == (threshold < 100)


def test_batch_cap_is_enforced_across_micro_batches(spark, tmp_path):
    job = consume_all(
        summary(spark, tmp_path, batch_cap=2), loads(spark, LINES[:5], LINES[5:])
    )
    expected = [(1, 1, 1), (2, 2, 0), (3, 2, 1), (5, 1, 0)]
    assert rows(job.frequencies().drop("first_seen")) == expected
    assert (job.total_items, job.range_items) == (10, 6)
    assert rows(job.sketch().item_counts()) == [(6,)]


def test_live_stream_stops_at_threshold_and_restart_ingests_nothing(spark, tmp_path):
    input_dir = write_batches(tmp_path / "in", BATCHES)
    for _ in range(2):
        lines_df = read_line_stream(spark, input_dir, files_per_batch=1)
        state_dir = str(tmp_path / "state")
        job = tm.consume_until(
            lines_df, 1, 5, HASHING, 5, state_dir, interval="1 second", timeout=300
        )
        assert job.is_finished and not spark.streams.active
        assert [row[1:] for row in rows(job.ledger())] == [(4, 3, 4, 3), (3, 3, 7, 6)]


def test_socket_report_stops_unbounded_source_at_threshold(
    spark, tmp_path, monkeypatch
):
    # Replace the socket with Spark's rate-micro-batch source to avoid opening a port.
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 40).load()
    )
    lines_df = rate_df.selectExpr("string(value % 8) AS line")
    monkeypatch.setattr(sketch, "read_line_stream", lambda *args: lines_df)
    report = tm.socket_sketch_report(
        spark,
        5,
        256,
        1,
        4,
        2,
        "feed.example",
        7101,
        str(tmp_path),
        threshold=50,
        timeout=300,
    ).first()
    assert report.source == "socket://feed.example:7101"
    assert (report.total_items, report.range_items, report.f2) == (80, 40, 0.25)


def test_report_limits_archive_reads_past_threshold(spark, tmp_path, monkeypatch):
    archive_path = str(tmp_path / "lines.parquet")
    frame(
        spark, [(n, timestamp_at(n // 10), "3") for n in range(1000)], "item_lines"
    ).write.parquet(archive_path)
    batch_sizes = []
    original_update = SummaryJob.update

    def spy_update(job, batch_df):
        batch_sizes.append(batch_df.count())
        return original_update(job, batch_df)

    monkeypatch.setattr(SummaryJob, "update", spy_update)
    report_df = tm.stream_sketch_report(
        spark,
        3,
        8,
        1,
        5,
        1,
        f"{archive_path}/",
        str(tmp_path),
        threshold=25,
        source_format="archive",
    )
    assert report_df.first().total_items == 30 and sum(batch_sizes) <= 60


@pytest.mark.parametrize("options", [{}, {"files_per_trigger": 1}])
def test_text_files_with_identical_mtimes_are_separate_batches(
    spark, tmp_path, options
):
    input_dir = write_batches(tmp_path / "in", [[3] * 10] * 6)
    for path in Path(input_dir).iterdir():
        os.utime(path, (1000, 1000))
    report_df = tm.stream_sketch_report(
        spark, 3, 8, 1, 5, 1, input_dir, str(tmp_path), 15, **options
    )
    assert report_df.first().total_items == 20


def test_restart_after_crash_matches_uninterrupted_run(spark, tmp_path):
    dirty_lines = [*LINES[:6], (19, timestamp_at(1), " 4.0 ")]
    streams = loads(spark, dirty_lines, LINES[6:])
    crash_after_commit(
        summary(spark, tmp_path / "a", on_error="quarantine"), next(streams)
    )
    resumed_job = summary(spark, tmp_path / "a", on_error="quarantine").consume(
        next(streams)
    )
    baseline_job = consume_all(summary(spark, tmp_path / "b"), loads(spark, LINES))
    assert rows(resumed_job.ledger()) == rows(baseline_job.ledger())
    assert rows(resumed_job.frequencies()) == rows(baseline_job.frequencies())
    assert rows(resumed_job.sketch().cells) == rows(baseline_job.sketch().cells)
    assert rows(resumed_job.quarantine()) == dirty_lines[-1:]


def test_malformed_line_fails_job_only_if_its_batch_is_ingested(spark, tmp_path):
    lines = [*LINES, (99, timestamp_at(2), "ping")]
    stopped_job = consume_all(
        summary(spark, tmp_path / "a", threshold=5), loads(spark, lines)
    )
    assert stopped_job.total_items == 7
    with pytest.raises(StreamingQueryException, match="malformed line.*'ping'"):
        consume_all(summary(spark, tmp_path / "b"), loads(spark, lines))


def test_rejects_state_with_mismatched_settings(spark, tmp_path):
    consume_all(summary(spark, tmp_path), loads(spark, LINES))
    mismatched_settings = [
        (1, 6, 3, 4, 42),
        (1, 5, 2, 4, 42),
        (1, 5, 3, 8, 42),
        (1, 5, 3, 4, 7),
    ]
    for left, right, *hashing_args in mismatched_settings:
        with pytest.raises(ValueError, match="settings"):
            SummaryJob(
                spark, str(tmp_path), left, right, tm.SeededHashing(*hashing_args)
            )
