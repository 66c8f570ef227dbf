"""Tests for duplicate passage detection against brute-force sliding window counts."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymesh.llm import suffix_dedup
from tallymesh.llm.suffix_buckets import window_runs
from tallymesh.llm.suffix_dedup import (
    find_passages,
    find_repeats,
    remaining_bytes,
    remaining_text,
)
from tallymesh.llm.suffix_sort import DIFFERENCE_COVERS, sort_suffixes
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), dtype=bool)
        for pos in range(len(text) - length + 1):
            duplicate_mask[pos : pos + length] |= (
                window_counts[text[pos : pos + length]] > 1
            )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], remaining


def brute_force_passages(rows, min_words, min_bytes):
    def iter_word_windows(text):
        matches = list(re.finditer(rb"\S+", text))
        words = [match[0] for match in matches]
        for i, last in enumerate(matches[min_words - 1 :]):
            yield b" ".join(words[i : i + min_words]), (matches[i].start(), last.end())

    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        words for text in texts for words, _ in iter_word_windows(text)
    )
    for text, (doc_id, byte_spans, _) in zip(texts, brute_force_dedup(rows, min_bytes)):
        duplicate_mask = np.zeros(len(text), dtype=bool)
        word_spans = [
            span for words, span in iter_word_windows(text) if window_counts[words] > 1
        ]
        gaps = [
            (a, b) for (_, a), (b, _) in pairwise(word_spans) if text[a:b].isspace()
        ]
        for start, end in byte_spans + word_spans + gaps:
            duplicate_mask[start:end] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(zip(bounds[::2], bounds[1::2]))


def collect_dedup_results(docs, *args):
    result = find_repeats(docs, *args)
    rows = result.select("doc_id", "spans", remaining_bytes("text", "spans")).collect()
    return normalize_rows(
        (i, list(map(tuple, spans)), bytes(remaining)) for i, spans, remaining in rows
    )


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 30, b"abc" * 25]), min_size=1
    ),
    st.integers(1, 120),
)
def test_suffixes_are_sorted_to_the_exact_depth(parts, depth):
    text = b"".join(parts)
    depth = min(depth, len(text))
    starts = np.arange(len(text) - depth + 1)
    suffixes, is_new = sort_suffixes(text, starts, depth)
    windows = [text[pos : pos + depth] for pos in suffixes]
    assert sorted(suffixes) == list(starts)
    assert windows == sorted(windows)
    assert list(is_new) == [a != b for a, b in zip(windows, [None, *windows])]


@pytest.mark.parametrize("band", [None, 8, 1])
def test_runs_cover_each_window_once_and_equal_windows_share_a_key(band):
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 500, 70_000)]
    keys, positions = {}, []
    for rows, runs in window_runs(texts, 12, band):
        for row, start, num_windows, key in zip(
            rows, runs["start"], runs["windows"], runs["key"]
        ):
            for pos in range(start, start + num_windows):
                assert keys.setdefault(texts[row][pos : pos + 12], key) == key
                positions.append((row, pos))
    assert positions == [
        (row, pos) for row, t in enumerate(texts) for pos in range(len(t) - 11)
    ]


def test_finds_duplicate_passages_of_at_least_400_bytes(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 300)
    duplicate = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, 90)}<{passage[:400]}>{generate_text(rng, 90)}",
        f"[{passage[:400]}]",
        f"({passage[500:899]})",
        f"[{passage[500:899]}]",
        duplicate,
        duplicate,
        duplicate[:700] + "é" + duplicate[700:],
        "ab" * 200,
        "c" * 401,
        generate_text(rng, 40_000) + passage[:450],
        passage[:200],
        passage[200:400],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = collect_dedup_results(documents(spark, rows))
    assert result == normalize_rows(brute_force_dedup(rows, 400))
    spans = {doc_id: doc_spans for doc_id, doc_spans, _ in result}
    assert (spans[1], spans[2], spans[7], spans[8]) == ([(1, 401)], [], [], [(0, 401)])


@pytest.mark.parametrize("length", [1, 9, 70])
def test_hot_keys_are_split_without_changing_the_result(strained, length):
    rng = random.Random(length)
    line = generate_text(rng, 14)
    rows = [
        (i, f"{generate_text(rng, 12)} {line} {generate_text(rng, 12)}")
        for i in range(40)
    ]
    rows += [*EDGE_CASE_ROWS, (None, line * 3), (1, "x" * 300)]
    assert collect_dedup_results(
        documents(strained, rows), length, 300
    ) == normalize_rows(brute_force_dedup(rows, length))


def test_shared_line_does_not_cause_bucket_skew(spark, monkeypatch):
    rng = random.Random(3)
    line = generate_text(rng, 85)[:380]
    rows = [
        (i, f"{generate_text(rng, 20)} {line} {generate_text(rng, 20)}")
        for i in range(300)
    ]
    max_bucket_sizes = []

    def buckets_spy(*args, make_buckets=suffix_dedup._buckets):
        buckets = make_buckets(*args)
        max_bucket_sizes.append(
            max(size for _, size in buckets.groupBy("bucket").sum("size").collect())
        )
        return buckets

    monkeypatch.setattr(suffix_dedup, "_buckets", buckets_spy)
    assert collect_dedup_results(documents(spark, rows), 400, 10_000) == normalize_rows(
        brute_force_dedup(rows, 400)
    )
    assert max_bucket_sizes[0] < 50_000


def test_word_and_byte_spans_are_merged(spark):
    rng = random.Random(4)
    words = ["a", "b", "é", "cc", "d" * 12]
    separators = [" ", " ", " ", "\n", " \t"]
    rows = [
        (
            i,
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(90))
            ),
        )
        for i in range(60)
    ]
    rows += EDGE_CASE_ROWS
    result = (
        find_passages(documents(spark, rows), 6, 30).select("doc_id", "spans").collect()
    )
    spans = normalize_rows((i, list(map(tuple, doc_spans))) for i, doc_spans in result)
    assert spans == normalize_rows(brute_force_passages(rows, 6, 30))


def test_remaining_text_drops_partial_utf8_characters(spark):
    rows = [(1, "xä0123456789äy"), (2, "zŤ0123456789öw"), (3, None), (4, "short")]
    result = find_repeats(documents(spark, rows), 10)
    actual = result.select(
        "doc_id", remaining_text("text", "spans"), "key", "`a.b`"
    ).collect()
    expected = [(1, "xy"), (2, "zw"), (3, None), (4, "short")]
    assert normalize_rows(actual) == [(*row, "extra", "extra") for row in expected]


def test_empty_table(spark):
    assert collect_dedup_results(documents(spark, [])) == []
