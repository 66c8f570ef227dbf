"""Document fingerprinting and near-duplicate detection with spot signatures.

A signature is a stop word, the *anchor*, plus the chain of content words that follows it. Stop
words are frequent in prose but rare in menus and link lists, so signatures capture a page's main
content rather than its boilerplate. See Theobald, Siddharth and Paepcke, "SpotSigs: Robust and
Efficient Near Duplicate Detection in Large Web Collections", 2008.
"""

import math
import string
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymesh.arguments import require_positive
from tallymesh.llm.arrays import (
    to_list_array,
    run_start_mask,
    sequence_lengths,
    lengths_to_offsets,
    parent_indices,
    mix64,
)
from tallymesh.llm.frames import (
    TILE_COLUMNS,
    snapshot_with_shuffle_cleanup,
    tile_for_join,
    with_components,
)
from tallymesh.llm.texts import SMALL_CHUNK_BYTES, map_texts
from tallymesh.llm.words import Words
from tallymesh.operators.components import connected_components
from tallymesh.plans.scratch import snapshot, temporary_snapshots
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Articles, prepositions, conjunctions and auxiliaries of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it of on that the this to was were with
    au dans de des du en est et la le les pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht und von zu
    con del el es las los para por se una y
    """.split())

MIN_SIMILARITY = 0.8
TILE_ROWS = 1_024

_SCHEMES = ("chains", "shingles")

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Tolerance that prevents floating-point error from pruning valid candidates.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Configuration for signature extraction.

    Attributes:
        chain: Number of content words per signature.
        distance: Stride between the content words of a chain.
        min_spots: Minimum number of anchors needed to use chains. If either of two texts has
            fewer, both are compared by *shingles*, which treat every word as both anchor and
            content. This keeps short texts and texts in other languages distinguishable.
    """

    anchors: Collection[str] = STOP_WORDS
    chain: int = 3
    distance: int = 1
    min_spots: int = 8

    def __post_init__(self) -> None:
        require_positive(
            chain=self.chain, distance=self.distance, min_spots=self.min_spots
        )


def _normalize_text(text: bytes) -> bytes:
    lowered = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )
    return lowered.translate(_PUNCTUATION_TO_SPACE).strip() or lowered


def _chain_sets(
    words: Words,
    is_anchor: np.ndarray,
    is_content: np.ndarray,
    spotting: SpotSigsConfig,
) -> list[np.ndarray]:
    """Hash each anchor with its content-word chain; return the sorted distinct hashes per text."""
    anchor_indices = np.flatnonzero(is_anchor)
    content_hashes = np.append(words.hashes[is_content], np.uint64(0))
    content_offsets = lengths_to_offsets(is_content)
    text_ends = np.cumsum(words.counts)
    content_ends = content_offsets[text_ends][
        parent_indices(words.counts)[anchor_indices]
    ]
    signatures = words.hashes[anchor_indices]
    for step in range(1, spotting.chain + 1):
        pos = content_offsets[anchor_indices + 1] + step * spotting.distance - 1
        signatures = (
            mix64(signatures) + content_hashes[np.where(pos < content_ends, pos, -1)]
        )
    by_text = np.split(
        signatures.view(np.int64), np.searchsorted(anchor_indices, text_ends[:-1])
    )
    return [hashes[run_start_mask(hashes)] for hashes in map(np.sort, by_text)]


def _max_shared_shingles(
    words: Words, is_anchor: np.ndarray, spotting: SpotSigsConfig
) -> np.ndarray:
    """Return an upper bound on the shingles each text can share with one that has too few anchors.

    The bound is the text's anchor-free shingle count plus the maximum number of shingles that can
    contain the other text's anchors.
    """
    text_indices = parent_indices(words.counts)
    text_ends = np.cumsum(words.counts)[text_indices]
    is_anchor_free = ~is_anchor
    for step in range(1, spotting.chain + 1):
        pos = np.arange(len(is_anchor)) + step * spotting.distance
        is_anchor_free &= (pos >= text_ends) | ~is_anchor.take(pos, mode="clip")
    anchor_free_counts = np.bincount(
        text_indices[is_anchor_free], minlength=len(words.counts)
    )
    return anchor_free_counts + (spotting.min_spots - 1) * (spotting.chain + 1)


def signature_sets(
    texts: list[bytes], spotting: SpotSigsConfig, at_least: float = 0.0
) -> pa.StructArray:
    """Compute the ``chains`` and ``shingles`` of each text; see ``spot_signatures``."""
    words = Words.of([_normalize_text(text) for text in texts])
    anchor_hashes = Words.of(
        [anchor.lower().encode() for anchor in spotting.anchors]
    ).hashes
    text_indices = parent_indices(words.counts)
    is_anchor = pc.is_in(words.hashes, pa.array(anchor_hashes)).to_numpy(
        zero_copy_only=False
    )
    has_min_anchors = (
        np.bincount(text_indices[is_anchor], minlength=len(texts)) >= spotting.min_spots
    )
    chains = _chain_sets(
        words, is_anchor & has_min_anchors[text_indices], ~is_anchor, spotting
    )
    all_words_mask = np.ones_like(is_anchor)
    shingles = _chain_sets(words, all_words_mask, all_words_mask, spotting)
    if at_least:
        max_shared = _max_shared_shingles(words, is_anchor, spotting)
        can_match = max_shared >= (at_least - _EPSILON) * sequence_lengths(shingles)
        shingles = [
            hashes if keep else hashes[:0]
            for hashes, keep in zip(shingles, can_match, strict=True)
        ]
    arrays = [
        to_list_array(np.concatenate(sets), sequence_lengths(sets))
        for sets in (chains, shingles)
    ]
    return pa.StructArray.from_arrays(arrays, _SCHEMES)


def spot_signatures(
    text: Column | str,
    spotting: SpotSigsConfig = SpotSigsConfig(),
    at_least: float = 0.0,
) -> Column:
    """Return the hashed signatures of a full text as sorted ``chains`` and ``shingles`` sets.

    A text with too few anchors has no chains, but every text has shingles, so any two texts can be
    compared under a common scheme. Case and ASCII punctuation are ignored, unless the text contains
    only punctuation. Signatures are truncated at the end of the text. Null or blank texts produce
    empty sets.

    Args:
        at_least: Omit a text's shingles if they cannot reach this ``signature_similarity``.
    """
    kernel = partial(signature_sets, spotting=spotting, at_least=at_least)
    result_type = "struct<chains: array<long>, shingles: array<long>>"
    return map_texts(text, kernel, result_type, SMALL_CHUNK_BYTES)


def _get_signature_set(signatures: Column | str, scheme: str) -> Column:
    return (col(signatures) if isinstance(signatures, str) else signatures)[scheme]


def _has_chains(signatures: Column | str) -> Column:
    return F.size(_get_signature_set(signatures, "chains")) > 0


def primary_signature_set(signatures: Column | str) -> Column:
    """Return a text's chains, falling back to its shingles if it has none."""
    chains, shingles = (_get_signature_set(signatures, scheme) for scheme in _SCHEMES)
    return when(_has_chains(signatures), chains).otherwise(shingles)


def fingerprint(signatures: Column | str) -> Column:
    """Hash the ``primary_signature_set`` to 32 hex digits; equal sets or texts hash the same."""
    halves = (
        F.hex(xxhash64(lit(salt), primary_signature_set(signatures)))
        for salt in range(2)
    )
    return lower(concat(*(lpad(half, 16, "0") for half in halves)))


def _jaccard(left: Column, right: Column, at_least: float) -> Column:
    sizes = F.size(left), F.size(right)
    union_size = F.size(array_union(left, right))
    return (
        when(least(*sizes) == 0, 0.0)
        .when(least(*sizes) / greatest(*sizes) < at_least, 0.0)
        .otherwise((sizes[0] + sizes[1] - union_size) / union_size)
    )


def signature_similarity(
    left: Column | str, right: Column | str, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity over chains if both texts have them, otherwise over shingles.

    Returns 1 if both texts are blank. Short-circuits to 0 if the set sizes alone rule out a
    similarity of ``at_least``.
    """
    chain_similarity, shingle_similarity = (
        _jaccard(
            _get_signature_set(left, scheme),
            _get_signature_set(right, scheme),
            at_least,
        )
        for scheme in _SCHEMES
    )
    return (
        when(_has_chains(left) & _has_chains(right), chain_similarity)
        .when(
            F.size(primary_signature_set(left)) + F.size(primary_signature_set(right))
            == 0,
            1.0,
        )
        .otherwise(shingle_similarity)
    )


def fingerprint_documents(
    docs: DataFrame, spotting: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns computed from ``text``.

    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with those two names are replaced; all others pass through unchanged.
    """
    with_signatures = docs.withColumn("signatures", spot_signatures("text", spotting))
    return with_signatures.withColumn("fingerprint", fingerprint("signatures"))


def _build_postings(sets: DataFrame, min_likeness: float) -> DataFrame:
    """Build a prefix-filtered inverted index: ``node, size, own, partition, spot, reach``.

    Signatures are ranked by ascending frequency. If two sets share none before ``spot``, their
    remaining signatures bound the overlap, and therefore the size of a matching set. This size
    bound is ``reach``. It quickly drops too low for any match, which prunes frequent signatures.
    ``own`` is the fraction of a set's signatures that are unique to it. See Xiao, Wang, Lin and Yu,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008.
    """
    threshold = min_likeness - _EPSILON
    size = col("size")
    scheme_sets = array(
        *(_get_signature_set("signatures", scheme) for scheme in _SCHEMES)
    )
    by_scheme = sets.select("node", posexplode(scheme_sets).alias("scheme", "spots"))
    with_size = by_scheme.withColumn("size", F.size("spots"))
    exploded = with_size.select(
        "node", "scheme", "size", explode("spots").alias("spot")
    )
    shared = snapshot_with_shuffle_cleanup(
        exploded.groupBy("spot").count().filter("count > 1")
    )
    with_counts = skew_aware_join(
        exploded, shared, ["spot"], hot=HotKeys.among(shared.frame, ["spot"], "count")
    )
    by_rarity = sort_array(collect_list(struct("count", "spot")))["spot"].alias("spots")
    ranked = with_counts.groupBy("node", "scheme", "size").agg(
        by_rarity, count("*").alias("shared")
    )
    return (
        ranked.select(
            "node", "size", "shared", posexplode("spots").alias("rank", "spot")
        )
        .select(
            "node",
            "size",
            (1 - col("shared") / size).alias("own"),
            floor(log(size) / -math.log(threshold)).alias("partition"),
            "spot",
            floor((col("shared") - col("rank")) * (1 + 1 / threshold) - size).alias(
                "reach"
            ),
        )
        .filter(col("reach") >= size * threshold)
    )


def _bucket_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probe (``seeker``) and index (``held``) postings, keyed by bucket (``shelf``).

    A bucket is one signature within a set-size partition. A posting is indexed only if its
    ``reach`` allows a match of equal or greater size, which falls in the same or next partition.
    """
    posting = struct(*postings.drop("spot", "partition").columns)
    bucket_key = xxhash64("spot", "partition").alias("shelf")
    target_partitions = explode(array("partition", col("partition") + 1))
    indexed = postings.filter("reach >= size").withColumn(
        "partition", target_partitions
    )
    probes = postings.select(bucket_key, posting.alias("seeker"))
    return probes, indexed.select(bucket_key, posting.alias("held"))


def _passes_size_filter(other: str) -> Column:
    return expr(f"seeker.size <= {other}.reach AND {other}.size <= seeker.reach")


def _verified(pairs: DataFrame, sets: DataFrame, min_likeness: float) -> DataFrame:
    joined = candidates = snapshot_with_shuffle_cleanup(pairs.distinct()).frame
    for side in "ab":
        side_sets = sets.select(
            col("node").alias(side), col("signatures").alias(f"{side}_set")
        )
        joined = HotKeys.of(candidates, [side]).join(joined, side_sets, [side])
    is_similar = signature_similarity("a_set", "b_set", min_likeness) >= min_likeness
    return snapshot_with_shuffle_cleanup(
        joined.filter(is_similar).select("a", "b")
    ).frame


def _pairs_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each set with the representative (lowest ``own``) of every bucket it probes."""
    probes, indexed = _bucket_postings(postings)
    representative = F.min(
        struct("held.own", "held.node", "held.size", "held.reach")
    ).alias("leader")
    joined = skew_aware_join(
        probes,
        snapshot_with_shuffle_cleanup(indexed.groupBy("shelf").agg(representative)),
        ["shelf"],
    )
    pairs = joined.filter(_passes_size_filter("leader")).selectExpr(
        "leader.node AS a", "seeker.node AS b"
    )
    return pairs.filter("a != b")


def _pairs_across_clusters(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Return cross-cluster candidate pairs that share a bucket and pass the size filter.

    A probe is joined to a cluster's members only if it passes the filter against the cluster's
    minimum ``size`` and maximum ``reach``.
    """

    def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        left, right = tile_for_join(left, right, on, tile_rows)
        return left.join(right, [*on, *TILE_COLUMNS])

    probes, indexed = _bucket_postings(postings)
    members = indexed.withColumn("cluster", col("held.cluster"))
    bounds = struct(
        F.min("held.size").alias("size"), F.max("held.reach").alias("reach")
    )
    clusters = snapshot_with_shuffle_cleanup(
        members.groupBy("shelf", "cluster").agg(bounds.alias("bounds"))
    ).frame
    cross_cluster = tiled_join(probes, clusters, ["shelf"]).filter(
        "seeker.cluster != cluster"
    )
    eligible_probes = snapshot_with_shuffle_cleanup(
        cross_cluster.filter(_passes_size_filter("bounds")).select(
            "shelf", "cluster", "seeker"
        )
    )
    candidates = tiled_join(
        eligible_probes.frame, members, ["shelf", "cluster"]
    ).filter(_passes_size_filter("held"))
    ordered_pairs = candidates.filter(
        "(held.size, held.node) < (seeker.size, seeker.node)"
    )
    return ordered_pairs.selectExpr("held.node AS a", "seeker.node AS b")


def _find_links(sets: DataFrame, min_likeness: float, tile_rows: int) -> DataFrame:
    """Find edges that connect all similar sets, avoiding all-pairs comparison within a cluster.

    The first pass compares each set with the representatives of its buckets. The second pass
    compares only sets that are still in different clusters and pass the size filter.
    """
    postings = snapshot_with_shuffle_cleanup(_build_postings(sets, min_likeness)).frame
    initial_edges = _verified(_pairs_with_representatives(postings), sets, min_likeness)
    labelled = skew_aware_join(
        postings.drop("own"), connected_components(initial_edges), ["node"], "left"
    )
    clustered = labelled.withColumn("cluster", coalesce("component", "node")).drop(
        "component"
    )
    cross_cluster_pairs = _pairs_across_clusters(
        snapshot_with_shuffle_cleanup(clustered).frame, tile_rows
    )
    return initial_edges.union(_verified(cross_cluster_pairs, sets, min_likeness))


def spot_components(
    docs: DataFrame,
    min_likeness: float = MIN_SIMILARITY,
    spotting: SpotSigsConfig = SpotSigsConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, fingerprint, component_id``.

    Two documents are connected if their ``signature_similarity`` is at least ``min_likeness``,
    with no false negatives. ``component_id`` is the smallest id in the connected component.

    Returns one row per input row, including duplicates; empty input gives empty output. Null and
    blank texts form a single component. Rows with a null ``doc_id`` are included, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored.

    Args:
        tile_rows: Number of sets per join side that a task pairs at a time for a hot signature.
            Does not affect the result.
    """
    require_positive(tile_rows=tile_rows)
    if not _EPSILON < min_likeness <= 1:
        raise ValueError(
            f"min_likeness must be above 0 and at most 1, got {min_likeness}"
        )
    signatures = spot_signatures("text", spotting, min_likeness).alias("signatures")
    # Texts with the same key have a similarity of 1, so they belong to the same component.
    key = {
        "fingerprint": fingerprint("signatures"),
        "has_chains": _has_chains("signatures"),
    }
    doc_signatures = snapshot(docs.select("doc_id", signatures).withColumns(key)).frame
    with temporary_snapshots() as scope:
        deduplicated = doc_signatures.groupBy(*key, "signatures").agg(
            F.min("doc_id").alias("first_id")
        )
        sets = snapshot_with_shuffle_cleanup(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        nodes = sets.select("node", "first_id", *key)
        labelled = with_components(
            nodes, _find_links(sets.frame, min_likeness, tile_rows)
        ).frame
        components = scope.keep(
            snapshot_with_shuffle_cleanup(
                labelled.select(*key, "component_id").distinct()
            )
        )
    members = skew_aware_join(doc_signatures.drop("signatures"), components, list(key))
    return members.select("doc_id", "fingerprint", "component_id")
