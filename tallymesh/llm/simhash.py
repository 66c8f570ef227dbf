"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each 64-bit fingerprint is split into three segments. If two fingerprints are within Hamming
distance 4, at least two segments differ by at most two bits, and each of those shares a Golay
index. Within distance 2, at least one segment is identical. Each segment is therefore paired with
the next to form LSH keys, and candidates that share a key are verified by exact Hamming distance.
There are no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    explode_outer,
    first,
    lit,
)

from tallymesh.arguments import require_at_most, require_non_negative, require_positive
from tallymesh.llm import golay
from tallymesh.llm.arrays import to_list_array
from tallymesh.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    snapshot_with_shuffle_cleanup,
    unwrap,
    with_components,
    wrap,
)
from tallymesh.llm.texts import hash_strings, map_texts
from tallymesh.plans.scratch import snapshot, temporary_snapshots
from tallymesh.plans.skew import HotKeys, skew_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_KEY_THRESHOLD = 16

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_SUPPORTED_DISTANCE = 4
_VOTE_BATCH_SIZE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = hash_strings(map(b" ".join, shingles))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer
    than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, compute_fingerprints, "long")


def lsh_keys(fingerprints: np.ndarray, max_distance: int) -> pa.ListArray:
    """Return distinct LSH keys per fingerprint. Any two within ``max_distance`` bits share one."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [golay.nearby_indices(segment) for segment in segments]
    has_identical_segment = max_distance < len(segments)
    segment_keys = []
    for segment_id, segment in enumerate(segments):
        leading = segment[:, None] if has_identical_segment else indices[segment_id]
        suffix = indices[(segment_id + 1) % len(segments)]
        prefix = (segment_id << golay.WORD_BITS | leading) << golay.INDEX_BITS
        segment_keys.append(
            (prefix[:, :, None] | suffix[:, None, :]).reshape(len(fingerprints), -1)
        )
    keys = np.sort(np.hstack(segment_keys), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return to_list_array(keys[is_first_occurrence], is_first_occurrence.sum(axis=1))


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def _pairs_by_midpoint(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Generate enough candidate pairs to connect a dense cluster, in time linear in its size.

    Any two matching fingerprints have a midpoint in Hamming space. The fingerprint closest to that
    midpoint is within ``max_distance`` of both, so they only need to be compared with it.
    """
    flip_masks = np.array(
        golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    exploded = nodes.select(
        col("node").alias("b"), explode(lit(flip_masks)).alias("flip")
    )
    midpoint_window = Window.partitionBy(col("b").bitwiseXOR(col("flip")))
    closest = first("b").over(midpoint_window.orderBy(bit_count("flip"), "b"))
    return exploded.select(closest.alias("a"), "b").filter("a != b")


def _find_links(
    nodes: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return verified edges ``a, b`` connecting distinct fingerprints within ``max_distance``."""

    @arrow_udf("array<long>")
    def golay_keys(fingerprints: pa.Array) -> pa.Array:
        return lsh_keys(fingerprints.to_numpy(), max_distance)

    keyed = nodes.select("node", explode_outer(golay_keys("node")).alias("key"))
    shared_keys = snapshot_with_shuffle_cleanup(
        keyed.groupBy("key").count().filter("count > 1"), largest=F.max("count")
    )
    hot_keys = HotKeys.among(
        shared_keys.frame, ["key"], "count", shared_keys.stats["largest"] or 0
    )
    members = snapshot_with_shuffle_cleanup(
        skew_aware_join(keyed, shared_keys, ["key"], hot=hot_keys)
    ).frame

    is_hot_key = col("count") > hot_key_threshold
    left, right = (
        members.filter(~is_hot_key).select("key", col("node").alias(n)) for n in "ab"
    )
    sparse_pairs = left.join(right, "key").filter("a < b").select("a", "b")
    dense_pairs = _pairs_by_midpoint(
        members.filter(is_hot_key).select("node").distinct(), max_distance
    )
    return (
        sparse_pairs.union(dense_pairs)
        .filter(_hamming_distance("a", "b") <= max_distance)
        .distinct()
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Add ``component_id`` to rows that have a ``doc_id`` and a fingerprint in ``node``."""
    require_non_negative(max_distance=max_distance)
    require_at_most(_MAX_SUPPORTED_DISTANCE, max_distance=max_distance)
    require_positive(crowded_key=hot_key_threshold)
    materialised = snapshot(fingerprints).frame
    with temporary_snapshots() as scope:
        nodes = snapshot_with_shuffle_cleanup(
            materialised.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        components = with_components(
            nodes, _find_links(nodes.frame, max_distance, hot_key_threshold)
        )
        component_lookup = scope.keep(
            snapshot_with_shuffle_cleanup(
                components.frame.select("node", "component_id")
            )
        )
    return skew_aware_join(materialised, component_lookup, ["node"])


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowded_key: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, fingerprint, component_id``.

    Documents are connected if their ``simhash`` differs by at most ``max_distance`` bits (0 to 4).
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated first, so exact duplicates add no comparison cost.

    The output has one row per input row, including duplicates, so empty input gives empty output.
    Null and empty texts have fingerprint 0 and are matched normally. A null ``doc_id`` is included,
    but is only used as the ``component_id`` if the component has no other id. Other columns are
    ignored.

    Args:
        crowded_key: The hot key threshold. LSH buckets with more fingerprints than this are
            compared via midpoints instead of pairwise. It does not affect the result.
    """
    fingerprints = docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    components = _assign_components(fingerprints, max_distance, crowded_key)
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``simhash_components`` cluster.

    All columns are preserved. If several rows share that id and the same fingerprint, such as
    exact duplicates, only one is kept.
    """
    fingerprint = simhash("text", shingle_words)
    keyed = wrap(docs, **document_key(), doc_id=col("doc_id"), node=fingerprint)
    components = _assign_components(keyed.drop("row"), max_distance, HOT_KEY_THRESHOLD)
    representatives = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = representatives.groupBy("doc", "node").agg(
        F.min("text_hash").alias("text_hash")
    )
    canonical_docs = keyed.select("row", *DOCUMENT_KEY_COLUMNS).join(
        canonical_keys, DOCUMENT_KEY_COLUMNS, "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(*DOCUMENT_KEY_COLUMNS)
    )
    return unwrap(canonical_docs.withColumn("copy", row_number).filter("copy = 1"))
