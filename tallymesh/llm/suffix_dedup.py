"""Remove long duplicate passages from a corpus using suffix sorting.

The full suffix array is never materialized. It is built one bucket at a time:

1. Runs of suffixes are assigned bucket keys such that equal prefixes share a key
   (``suffix_buckets``). A run with a unique key has no duplicates, so text is fetched only for
   the remaining *candidate* runs.
2. Identical text segments are deduplicated, and keys that are still oversized are split using
   finer-grained keys.
3. Each bucket is sorted with a difference cover (``suffix_sort``). A suffix that differs from both
   of its neighbours is unique; every other candidate starts a duplicate passage.

Bytes are compared rather than hashes, so the result is exact. Word-level matching runs the same
search over texts in which each word is encoded as a fixed-width hash.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallymesh.arguments import require_positive
from tallymesh.llm.arrays import sequence_lengths, lengths_to_offsets, concat_ranges
from tallymesh.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    snapshot_with_shuffle_cleanup,
    unwrap,
    wrap,
)
from tallymesh.llm.suffix_buckets import window_runs
from tallymesh.llm.suffix_sort import sort_suffixes, singleton_mask
from tallymesh.llm.texts import (
    CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    map_texts,
    text_slices,
    utf8,
    word_count,
)
from tallymesh.llm.words import Words
from tallymesh.plans.combining import sum_by_key
from tallymesh.plans.scratch import Snapshot, temporary_snapshots
from tallymesh.plans.skew import HotKeys, skew_aware_join

MIN_BYTES = 400
MIN_WORDS = 51
BUCKET_BYTES = 1 << 20

# Width of each word's hash code, chosen to keep encoded text about as long as the original.
_WORD_CODE_BYTES = 6

# Decreasing band widths for splitting oversized keys. The last leaves one distinct segment per key.
_BANDS = (64, 8, 1)

_RUN_SCHEMA = "doc long, text_hash long, start long, windows long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _extract_window_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["bytes"], CHUNK_BYTES):
            chunk = batch[rows]
            yield pa.concat_batches(
                pa.record_batch(
                    {
                        name: chunk[name].take(text_indices)
                        for name in DOCUMENT_KEY_COLUMNS
                    }
                    | runs
                )
                for text_indices, runs in window_runs(
                    chunk["bytes"].to_pylist(), length
                )
            )


def _find_candidate_runs(texts: DataFrame, length: int) -> Snapshot:
    """Return each document's ``runs`` whose minimizer also occurs elsewhere."""
    schema = f"{_RUN_SCHEMA}, key long, recurs boolean"
    runs = snapshot_with_shuffle_cleanup(
        texts.mapInArrow(partial(_extract_window_runs, length=length), schema)
    )
    # Anti-join on the location of unique runs; joining on shared keys would skew on hot keys.
    location_cols = [*DOCUMENT_KEY_COLUMNS, "start"]
    is_unique = (count("*") == 1) & ~bool_or("recurs")
    location_aggs = (F.min(name).alias(name) for name in location_cols)
    by_key = runs.frame.groupBy("key").agg(is_unique.alias("lone"), *location_aggs)
    shared_runs = runs.frame.join(
        by_key.filter("lone").select(*location_cols), location_cols, "anti"
    )
    runs_agg = collect_set(struct("start", "windows", "key")).alias("runs")
    candidates = snapshot_with_shuffle_cleanup(
        shared_runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(runs_agg)
    )
    runs.release()
    return candidates


def _deduplicate_segments(texts: DataFrame, length: int) -> Snapshot:
    """Extract a segment per run from ``bytes``, which starts at ``offset``, and deduplicate them.

    A segment's location is meaningful only when ``copies`` is 1.
    """
    runs = texts.select(
        *DOCUMENT_KEY_COLUMNS, "bytes", "offset", "copies", inline("runs")
    )
    segment = substring("bytes", col("start") + 1, col("windows") + length - 1)
    deduplicated = runs.groupBy("key", segment.alias("bytes")).agg(
        F.sum("copies").alias("copies"),
        F.min(col("offset") + col("start")).alias("offset"),
        *(F.min(name).alias(name) for name in DOCUMENT_KEY_COLUMNS),
    )
    return snapshot_with_shuffle_cleanup(
        deduplicated.withColumn("size", F.length("bytes")), size=F.sum("size")
    )


def _refine_runs(length: int, band_width: int) -> Column:
    fields = ["start", "windows", "key"]

    @arrow_udf("array<struct<start: long, windows: long, key: long>>")
    def split_runs(pieces: pa.Array) -> pa.Array:
        segment_ids, columns = zip(
            *window_runs(pieces.to_pylist(), length, band_width), strict=True
        )
        values = [np.concatenate([runs[name] for runs in columns]) for name in fields]
        offsets = lengths_to_offsets(np.bincount(np.concatenate(segment_ids))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(values, fields)
        )

    return split_runs("bytes")


def _buckets(pieces: Snapshot, length: int, bucket_bytes: int) -> DataFrame:
    """Assign each segment a ``bucket``, first splitting keys that exceed ``bucket_bytes``."""
    levels, total_bytes = [], 0
    for band_width in (width for width in _BANDS if width <= length):
        key_sizes = sum_by_key(
            ["key"], pieces.frame.selectExpr("key", "size", "1 AS pieces")
        )
        oversized = snapshot_with_shuffle_cleanup(
            key_sizes.filter((col("size") > bucket_bytes) & (col("pieces") > 1))
        )
        if not oversized.rows:
            break
        hot_keys = HotKeys.among(oversized.frame, ["key"], "pieces")
        join_oversized = partial(
            skew_aware_join,
            pieces.frame,
            oversized.select("key"),
            ["key"],
            hot=hot_keys,
        )
        levels.append(join_oversized("anti"))
        total_bytes += pieces.stats["size"]
        refined = join_oversized("semi").withColumn(
            "runs", _refine_runs(length, band_width)
        )
        pieces = _deduplicate_segments(refined, length)
    num_buckets = (total_bytes + (pieces.stats["size"] or 0)) // bucket_bytes + 1
    all_segments = reduce(DataFrame.unionByName, levels, pieces.frame)
    return all_segments.withColumn("bucket", pmod(xxhash64("key"), lit(num_buckets)))


def _find_unique_runs(bucket: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes in one bucket and return the runs of windows that occur only once."""
    segments = bucket["bytes"].to_pylist()
    sizes = sequence_lengths(segments)
    offsets = lengths_to_offsets(sizes)
    # A separator byte prevents runs in adjacent segments from merging.
    segment_starts = offsets[:-1] + np.arange(len(segments))
    text = b"\0".join(segments)
    suffixes, is_group_start = sort_suffixes(
        text, concat_ranges(segment_starts, sizes - length + 1), length
    )

    is_unique = np.zeros(len(text), dtype=bool)
    is_unique[suffixes[singleton_mask(is_group_start)]] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False, append=False)).reshape(-1, 2).T
    )
    segment_ids = np.searchsorted(segment_starts, run_starts, "right") - 1
    doc_offsets = (
        bucket["offset"].to_numpy()[segment_ids]
        + run_starts
        - segment_starts[segment_ids]
    )
    doc_keys = {name: bucket[name].take(segment_ids) for name in DOCUMENT_KEY_COLUMNS}
    runs = pa.table(doc_keys | {"start": doc_offsets, "windows": run_ends - run_starts})
    return runs.filter(bucket["copies"].to_numpy()[segment_ids] == 1)


def _covered_spans(
    candidates: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Return each document's maximal ``spans`` covered by non-unique candidate windows."""
    runs = (
        candidates.select(*DOCUMENT_KEY_COLUMNS, inline("runs"))
        .drop("key")
        .unionByName(unique_runs)
    )
    endpoints = explode(array("start", col("start") + col("windows"))).alias("at")
    # Each endpoint toggles between duplicate and unique, so two at the same position cancel out.
    toggles = (
        runs.select(*DOCUMENT_KEY_COLUMNS, endpoints)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "at")
        .count()
        .filter("count % 2 = 1")
    )
    sorted_positions = sort_array(collect_list("at"))
    byte_bounds = transform(
        sorted_positions, lambda pos, i: pos + i % 2 * (length - 1)
    ).alias("bounds")
    bounds = col("bounds")

    def is_gap_boundary(pos: Column, i: Column) -> Column:
        gap = when(i % 2 == 0, pos - get(bounds, i - 1)).otherwise(
            get(bounds, i + 1) - pos
        )
        return coalesce(gap > 0, lit(True))

    def build_span(i: Column) -> Column:
        return struct(bounds[i].alias("start"), bounds[i + 1].alias("end"))

    spans = transform(sequence(lit(0), size(bounds) - 2, lit(2)), build_span)
    return (
        toggles.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(byte_bounds)
        .withColumn("bounds", F.filter(bounds, is_gap_boundary))
        .select(*DOCUMENT_KEY_COLUMNS, spans.alias("spans"))
    )


def _repeated_spans(texts: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Return duplicate ``spans`` for documents that have any. Texts must be >= ``min_bytes``."""
    with temporary_snapshots() as scope:
        candidates = _find_candidate_runs(texts, min_bytes).frame
        candidate_texts = texts.join(candidates, DOCUMENT_KEY_COLUMNS).withColumns(
            {"offset": lit(0), "copies": lit(1)}
        )
        buckets = _buckets(
            _deduplicate_segments(candidate_texts, min_bytes), min_bytes, bucket_bytes
        )
        unique_runs = (
            buckets.drop("key", "size")
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _find_unique_runs(bucket, min_bytes), _RUN_SCHEMA
            )
        )
        return scope.keep(
            snapshot_with_shuffle_cleanup(
                _covered_spans(candidates, unique_runs, min_bytes)
            )
        ).frame


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add a ``spans`` column with the maximal duplicated byte ranges ``[start, end)`` of ``text``.

    A byte is duplicated if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same or any other document. All occurrences are marked, including the first.

    Returns one row per input row; empty input gives empty output. Null, empty and short texts have
    no spans. Duplicate rows match each other, and a null ``doc_id`` is treated like any other id.
    Texts are searched in full regardless of length. An existing ``spans`` column is replaced.

    Args:
        bucket_bytes: Average bytes of text per bucket. Sorting uses about 100 times as much
            memory. Does not affect the result.
    """
    require_positive(min_bytes=min_bytes, bucket_bytes=bucket_bytes)
    keyed = wrap(docs, **document_key(), bytes=utf8("text"))
    texts = keyed.drop("row").filter(F.length("bytes") >= min_bytes)
    matches = _repeated_spans(texts, min_bytes, bucket_bytes)
    return unwrap(
        keyed.join(matches, DOCUMENT_KEY_COLUMNS, "left"),
        spans=coalesce("spans", array()),
    )


def _word_codes(texts: list[bytes]) -> pa.Array:
    words = Words.of(texts)
    codes = (
        words.hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES]
    )
    by_text = np.split(codes, np.cumsum(words.counts)[:-1])
    return pa.array([text_codes.tobytes() for text_codes in by_text], pa.binary())


def _merge_spans(
    text: bytes, text_spans: list[dict], code_spans: list[dict]
) -> list[dict]:
    """Merge spans over the raw text and spans over its word codes into maximal byte ranges."""
    if not code_spans:
        return text_spans
    words = Words.of([text])
    ranges = [(span["start"], span["end"]) for span in text_spans]
    for span in code_spans:
        # Codes of different words can match partially, so count only complete codes.
        first = -(-span["start"] // _WORD_CODE_BYTES)
        last = span["end"] // _WORD_CODE_BYTES - 1
        ranges.append((words.begins[first], words.begins[last] + words.lengths[last]))
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def find_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    byte_spans: bool = False,
) -> DataFrame:
    """Like ``find_repeats``, but ``spans`` also cover duplicate sequences of ``min_words`` words.

    A word is any run of characters other than ASCII whitespace, with no minimum length. Whitespace
    between matched words is included in the span but does not have to match. Words are compared by
    48-bit hashes, so there are no false negatives, but a collision could match different words.

    Args:
        byte_spans: Also add a ``byte_spans`` column with the spans from ``find_repeats``.
    """
    require_positive(
        min_words=min_words, min_bytes=min_bytes, bucket_bytes=bucket_bytes
    )

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_spans_udf(
        texts: pa.Array, text_spans: pa.Array, code_spans: pa.Array
    ) -> pa.Array:
        rows = zip(texts, text_spans, code_spans, strict=True)
        return pa.array(
            [_merge_spans(*(value.as_py() for value in row)) for row in rows],
            _SPANS_TYPE,
        )

    keyed = wrap(docs, **document_key(), bytes=utf8("text"))
    texts = keyed.drop("row").filter(F.length("bytes") >= min_bytes)
    codes = map_texts("row.text", _word_codes, "binary", SMALL_CHUNK_BYTES).alias(
        "bytes"
    )
    encoded = keyed.filter(word_count("row.text") >= min_words).select(
        *DOCUMENT_KEY_COLUMNS, codes
    )
    byte_matches = _repeated_spans(texts, min_bytes, bucket_bytes)
    word_matches = _repeated_spans(encoded, min_words * _WORD_CODE_BYTES, bucket_bytes)
    matches = byte_matches.join(
        word_matches.withColumnRenamed("spans", "in_codes"),
        DOCUMENT_KEY_COLUMNS,
        "full",
    )
    input_bytes = when(col("in_codes").isNotNull(), utf8("row.text"))
    merged_spans = merge_spans_udf(input_bytes, coalesce("spans", array()), "in_codes")
    extra_cols = {"byte_spans": coalesce("spans", array())} if byte_spans else {}
    return unwrap(
        keyed.join(
            snapshot_with_shuffle_cleanup(matches).frame, DOCUMENT_KEY_COLUMNS, "left"
        ),
        spans=merged_spans,
        **extra_cols,
    )


def _iter_remaining_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts, spans, strict=True):
        data = text.as_py()
        bounds = [
            0,
            *(pos for span in text_spans.as_py() for pos in span.values()),
            len(data),
        ]
        yield [
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def remaining_bytes(text: Column | str, spans: Column | str) -> Column:
    """Return the text's bytes with ``spans`` removed, which may split a multi-byte character."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_remaining_parts(texts, spans)),
            pa.binary(),
            size=len(texts),
        )

    return remove_spans(utf8(text), spans)


def remaining_text(text: Column | str, spans: Column | str) -> Column:
    """Return the text without ``spans`` or any characters they split. Nulls are preserved."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_remaining_parts(texts, spans)
        )
        return pa.array(cleaned_texts, pa.string(), size=len(texts))

    has_spans = size(spans) > 0
    input_bytes = when(has_spans, utf8(text)).otherwise(lit(b""))
    return coalesce(when(has_spans, remove_spans(input_bytes, spans)), text)
