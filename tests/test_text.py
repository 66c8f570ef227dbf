"""Tests for text parsing and ingestion. Malformed lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tallymesh import read_edges, read_item_stream
from tallymesh.arguments import LONG_MAX, LONG_MIN
from tallymesh.queries import edges, reports
from tallymesh.sources.streams import read_line_stream
from tallymesh.sources.text import (
    parse_edge_lines,
    parse_item_lines,
    read_lines,
    get_valid_records,
    write_text_files,
)
from tallymesh.streaming.ingest import EdgeTable, ItemIngestJob
from tallymesh.streaming.job import run_stream
from tests.helpers import timestamp_at, frame, replay_loads, rows
from tests.samples import INVALID_LONG_STRINGS, VALID_LONG_STRINGS


def parse_long(text):
    if (
        re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", text)
        and LONG_MIN <= int(text) <= LONG_MAX
    ):
        return int(text)
    return None


def test_parse_item_lines(spark):
    lines_df = frame(
        spark,
        [(text,) for text in [*VALID_LONG_STRINGS, *INVALID_LONG_STRINGS]],
        "line string",
    )
    parsed = rows(parse_item_lines(lines_df))
    assert parsed == [
        *((value, None) for value in sorted(VALID_LONG_STRINGS.values())),
        *((None, text) for text in sorted(INVALID_LONG_STRINGS)),
    ]


FIELDS = st.one_of(
    st.integers(-(2**64), 2**64).map(str), st.text(" \t+-.019x", max_size=4)
)
LINES = st.lists(FIELDS, max_size=4).map(",".join)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(LINES, min_size=40))
def test_parse_edge_lines_matches_reference_parser(spark, lines):
    parsed_df = parse_edge_lines(
        frame(spark, [(line,) for line in lines], "line string")
    )
    endpoints = [
        tuple(map(parse_long, line.split(",")[:2])) for line in lines if "," in line
    ]
    assert rows(get_valid_records(parsed_df, "drop")) == sorted(
        pair for pair in endpoints if None not in pair
    )


def test_read_edges_does_not_canonicalize_records(spark, tmp_path):
    (tmp_path / "a b+c%.txt").write_bytes(b"1,2\r\n 2 ,+1,extra\n3,3")
    filename = "a b+c%.txt"
    assert rows(read_edges(spark, str(tmp_path))) == [
        (filename, 1, 2),
        (filename, 2, 1),
        (filename, 3, 3),
    ]


def test_archived_lines_round_trip_through_text_files(spark, tmp_path):
    lines = ["\ufeff1,2", "2,3", "1,3\r", "x\r4,5", "7,8", "6\n6,9", "%0A%25%"]
    lines_df = frame(spark, [("a", line) for line in lines], "edge_lines")
    data_dir = str(tmp_path)
    write_text_files(lines_df, f"{data_dir}/text")
    assert rows(read_lines(spark, f"{data_dir}/text")) == rows(lines_df)

    lines_df.write.parquet(f"{data_dir}/edge_lines.parquet")
    assert rows(edges.read_edges(spark, data_dir)) == [("a", 2, 3), ("a", 7, 8)]
    assert rows(edges.edge_file_validation(spark, data_dir)) == [
        ("a", 7, 2, 0, 1, 4, False)
    ]
    assert rows(reports.triangle_report_exact(spark, data_dir)) == [
        (2, 4, 1, "exact", 0)
    ]


def test_strict_load_reports_malformed_line_despite_column_pruning(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("1,2\nsrc,dst\n")
    with pytest.raises(
        SparkRuntimeException, match="malformed line in edges.txt: 'src,dst'"
    ):
        read_edges(spark, str(tmp_path)).count()
    assert read_edges(spark, str(tmp_path), on_error="drop").count() == 1
    with pytest.raises(ValueError, match="on_error"):
        read_edges(spark, str(tmp_path), on_error="ignore")


def test_incremental_edge_load_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    table = EdgeTable(spark, str(tmp_path / "table"))
    assert rows(table.records()) == []

    (input_dir / "a.txt").write_text("1,2\n1,2\n 3;4 \n")
    for _ in range(2):
        table.load(read_line_stream(spark, str(input_dir)))
    (input_dir / "b.txt").write_text("5,6\n\n")
    table.load(read_line_stream(spark, str(input_dir)))
    assert rows(table.records()) == [("a.txt", 1, 2), ("a.txt", 1, 2), ("b.txt", 5, 6)]
    assert rows(table.quarantine()) == [("a.txt", " 3;4 "), ("b.txt", "")]


def test_every_item_line_is_ingested_or_quarantined(spark, tmp_path):
    batches = [
        [(1, timestamp_at(), "7"), (2, timestamp_at(), " x ")],
        [(3, timestamp_at(1), "+7")],
    ]
    for lines_df in replay_loads(
        frame(spark, batch, "item_lines") for batch in batches
    ):
        ItemIngestJob(spark, str(tmp_path)).consume(lines_df)
    job = ItemIngestJob(spark, str(tmp_path))
    assert rows(job.records()) == [(1, timestamp_at(), 7), (3, timestamp_at(1), 7)]
    assert rows(job.quarantine()) == [(2, timestamp_at(), " x ")]


def test_read_item_stream_from_single_file(spark, tmp_path):
    (tmp_path / "items.txt").write_text("3\nping\n-4\n")
    (tmp_path / "other.txt").write_text("99\n")
    collected_rows = []

    def consume_stream(on_error):
        items_df = read_item_stream(spark, str(tmp_path / "items.txt"), on_error)
        writer = items_df.writeStream.foreachBatch(
            lambda batch_df, _: collected_rows.extend(rows(batch_df))
        )
        run_stream(writer, str(tmp_path / on_error))

    consume_stream("drop")
    assert collected_rows == [(-4,), (3,)]
    with pytest.raises(StreamingQueryException, match="ping"):
        consume_stream("fail")


def test_socket_addresses_are_validated_without_connecting(spark):
    stream_df = read_item_stream(spark, "socket://feed.example:7101")
    assert stream_df.isStreaming and stream_df.dtypes == [("item", "bigint")]
    for address in (
        "socket://feed.example",
        "socket://:1",
        "socket://feed.example:70000",
    ):
        with pytest.raises(ValueError, match="host:port"):
            read_line_stream(spark, address)
