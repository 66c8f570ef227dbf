"""Find near-duplicate vectors with a product-quantised index and verify them by exact cosine.

Identical vectors are deduplicated into one weighted node. Each node is stored in one inverted list
of the index (``quantisation``) and probes several, in two stages:

1. An int8-quantised copy of the vector is shuffled once per shelf (a group of lists) and compared
   with those lists' PQ codes. This prunes nearly all probed lists, but never one with a match.
2. The full vector is shuffled only to the remaining lists, where candidates are verified by exact
   cosine similarity.

Both stages run in tiles of bounded size. A tile emits node degrees and local connected components
rather than individual links, so a dense cluster produces neither an oversized task nor a row per
pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymesh.arguments import require_positive
from tallymesh.functions.kernels import find_local_roots
from tallymesh.llm.arrays import to_list_array, run_start_mask
from tallymesh.llm.frames import (
    TILE_COLUMNS,
    snapshot_with_shuffle_cleanup,
    tile_for_join,
    hash_uniform,
    with_components,
)
from tallymesh.llm.quantisation import (
    ProductIndex,
    quantise_int8,
    quantisation_error_bound,
    train_index,
    l2_normalize,
)
from tallymesh.plans.limits import Limits
from tallymesh.plans.scratch import Snapshot, snapshot, temporary_snapshots
from tallymesh.plans.skew import HotKeys, skew_aware_join

MIN_COSINE = 0.93
TILE_ROWS = 2_048

_BLOCK_ROWS = 256
_MAX_SAMPLE_VALUES = 1 << 23

# Tile size multiplier for screening: PQ codes and int8 vectors are small and few are compared.
_SCREEN_TILES = 32

# Allow for rounding error in the single-precision lookup tables.
_TOLERANCE = 0.01

_Rows = TypeVar("_Rows", pa.Table, pa.RecordBatch, np.ndarray)

_BLOCKING_COLUMNS = ["label", "dimensions"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PROBE_SCHEMA = pa.schema({"node": pa.int64(), "list": pa.int64()})
_TILE_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Cast embeddings to ``vector`` and add a 128-bit digest, null for rows that cannot link."""
    # Keep single precision to halve the shuffle size; it is upcast losslessly for comparison.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digests = (
        when(is_valid, xxhash64(lit(n), "label", vector)).alias(n)
        for n in _DIGEST_COLUMNS
    )
    return vectors.select(
        "vec_id",
        "label",
        size(vector).alias("dimensions"),
        vector.alias("vector"),
        *digests,
    )


def _to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding short rows."""
    lists = pa.chunked_array(column).combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width or lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _to_list_column(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _iter_blocks(rows: _Rows) -> Iterator[_Rows]:
    return (
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    )


def _sample(nodes: Snapshot, rows: int, seed: int) -> np.ndarray:
    width = nodes.stats["dimensions"]
    rows = min(rows, _MAX_SAMPLE_VALUES // width + 1)
    hashed = nodes.frame.select(
        "vector", hash_uniform(lit(seed), *_DIGEST_COLUMNS).alias("draw")
    )
    sampled = (
        hashed.where(col("draw") < 2 * (rows + 16) / nodes.rows)
        .orderBy("draw")
        .limit(rows)
    )
    return l2_normalize(_to_padded_matrix(sampled.toArrow()["vector"], width))


def _encode(
    batches: Iterator[pa.RecordBatch], index: ProductIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(batch):
            vectors = l2_normalize(_to_padded_matrix(block["vector"], index.dimensions))
            lists = index.nearest_lists(vectors)
            codes, errors = index.encode(index.residuals(vectors, lists[:, 0]))
            new_columns = [
                _to_list_column(lists),
                _to_list_column(codes.view(np.int8)),
                pa.array(errors),
            ]
            new_columns.append(_to_list_column(quantise_int8(vectors)))
            names = [*block.schema.names, "lists", "code", "error", "outline"]
            yield pa.record_batch([*block.columns, *new_columns], names=names)


def _apply_tiled_kernel(
    queries: DataFrame,
    members: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    tile_rows: int,
    join_key: str = "list",
    schema: pa.Schema = _TILE_RESULT_SCHEMA,
) -> DataFrame:
    """Run ``kernel`` per tile, covering each query-member pair exactly once.

    Rows are paired on the blocking columns and ``join_key``.
    """

    def process_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
        is_empty = not (len(tile_queries) and len(tile_members))
        return schema.empty_table() if is_empty else kernel(tile_queries, tile_members)

    on = [*_BLOCKING_COLUMNS, join_key]
    left, right = (
        side.groupBy(*on, *TILE_COLUMNS)
        for side in tile_for_join(queries, members, on, tile_rows)
    )
    return left.cogroup(right).applyInArrow(process_tile, from_arrow_schema(schema))


def _reach(members: pa.Table, min_cosine: float) -> np.ndarray:
    """Bound the distance from each member's PQ code to any match, by the triangle inequality."""
    return np.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy() + _TOLERANCE


def _group_by_list(rows: np.ndarray, lists: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(lists, kind="stable")
    starts = np.flatnonzero(run_start_mask(lists[order]))
    return dict(
        zip(
            lists[order[starts]].tolist(),
            np.split(rows[order], starts[1:]),
            strict=True,
        )
    )


def _screen_candidate_lists(
    queries: pa.Table, members: pa.Table, index: ProductIndex, min_cosine: float
) -> pa.Table:
    """Return ``node, list`` for each probed list with another node's code in the search radius.

    A query stops scanning a list at its first candidate, so a dense cluster takes linear time.
    """
    quantised = _to_padded_matrix(queries["outline"])
    query_ids = queries["node"].to_numpy()
    codes = _to_padded_matrix(members["code"]).view(np.uint8)
    member_ids = members["node"].to_numpy()
    radius = _reach(members, min_cosine)

    def filter_queries(
        query_rows: np.ndarray, member_rows: np.ndarray, list_id: int
    ) -> np.ndarray:
        residuals = index.residuals(
            l2_normalize(quantised[query_rows]), np.array([list_id])
        )
        error_bound = quantisation_error_bound(quantised[query_rows])
        is_pending = np.ones(len(query_rows), dtype=bool)
        for block in _iter_blocks(member_rows):
            distances = index.asymmetric_distances(codes[block], residuals[is_pending])
            is_near = distances <= (radius[block, None] + error_bound[is_pending]) ** 2
            is_near &= member_ids[block, None] != query_ids[query_rows[is_pending]]
            is_pending[np.flatnonzero(is_pending)[is_near.any(axis=0)]] = False
            if not is_pending.any():
                break
        return query_ids[query_rows[~is_pending]]

    probes = queries["lists"].combine_chunks()
    queries_by_list = _group_by_list(
        probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()
    )
    members_by_list = _group_by_list(
        np.arange(len(members)), members["list"].to_numpy()
    )
    batches = []
    for list_id in sorted(queries_by_list.keys() & members_by_list.keys()):
        for query_rows in _iter_blocks(queries_by_list[list_id]):
            matched_ids = filter_queries(query_rows, members_by_list[list_id], list_id)
            batches.append(
                pa.record_batch(
                    [matched_ids, np.full(len(matched_ids), list_id)],
                    schema=_PROBE_SCHEMA,
                )
            )
    return pa.Table.from_batches(batches, _PROBE_SCHEMA).combine_chunks()


def _promising_visits(
    stored: DataFrame, index: ProductIndex, min_cosine: float, tile_rows: int
) -> Snapshot:
    """Return the distinct ``node, list`` pairs that pass ``_screen_candidate_lists``.

    Full vectors are not read.
    """
    div_sql = f"div {index.shelf_lists}"
    list_groups = expr(f"explode(array_distinct(transform(lists, n -> n {div_sql})))")
    queries = stored.withColumn("shelf", list_groups).selectExpr(
        "node",
        "outline",
        *_BLOCKING_COLUMNS,
        "shelf",
        f"filter(lists, n -> n {div_sql} = shelf) AS lists",
    )
    members = stored.selectExpr(
        "node",
        "code",
        "error",
        *_BLOCKING_COLUMNS,
        "lists[0] AS list",
        f"lists[0] {div_sql} AS shelf",
    )
    screen = partial(_screen_candidate_lists, index=index, min_cosine=min_cosine)
    probes = _apply_tiled_kernel(
        queries, members, screen, tile_rows * _SCREEN_TILES, "shelf", _PROBE_SCHEMA
    )
    return snapshot_with_shuffle_cleanup(probes.distinct())


def _search_tile(
    queries: pa.Table, members: pa.Table, index: ProductIndex, min_cosine: float
) -> pa.Table:
    """Return ``node, root, links`` for the nodes that have links within one tile."""
    vectors = l2_normalize(_to_padded_matrix(members["vector"], index.dimensions))
    lists = _to_padded_matrix(members["lists"])
    codes = _to_padded_matrix(members["code"]).view(np.uint8)
    member_ids = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    radius_sq = _reach(members, min_cosine)[:, None] ** 2
    batches = []
    for block in _iter_blocks(queries):
        query_vectors = l2_normalize(
            _to_padded_matrix(block["vector"], index.dimensions)
        )
        query_ids = block["node"].to_numpy()
        is_near = (
            index.asymmetric_distances(
                codes, index.residuals(query_vectors, lists[:1, 0])
            )
            <= radius_sq
        )
        # Nodes that probe each other's list are paired twice; keep the smaller query id.
        home_lists, inverse = np.unique(block["home"].to_numpy(), return_inverse=True)
        is_mutual = np.stack(
            [(lists == list_id).any(axis=1) for list_id in home_lists], axis=1
        )[:, inverse]
        is_near &= ~is_mutual | (query_ids < member_ids[:, None])

        rows = np.flatnonzero(is_near.any(axis=1))
        columns = np.flatnonzero(is_near.any(axis=0))
        is_near[np.ix_(rows, columns)] &= (
            vectors[rows] @ query_vectors[columns].T >= min_cosine
        )
        member_rows, query_rows = np.nonzero(is_near)
        if member_rows.size:
            a = member_ids[member_rows]
            b = query_ids[query_rows]
            links = pa.record_batch({"a": a, "b": b, "a_rank": a, "b_rank": b})
            roots = next(find_local_roots([links], len(links)))
            endpoints = np.searchsorted(
                roots["node"].to_numpy(), np.concatenate([a, b])
            )
            weights = np.concatenate(
                [block["copies"].to_numpy()[query_rows], copies[member_rows]]
            )
            degrees = pa.array(np.bincount(endpoints, weights), pa.int64())
            batches.append(roots.append_column("links", degrees))
    return pa.Table.from_batches(batches, _TILE_RESULT_SCHEMA)


def _cluster_nodes(
    nodes: Snapshot, index: ProductIndex, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return the digest, ``n_links`` and ``component_id`` of every node."""
    vectors = nodes.frame.select("node", "copies", "vector", *_BLOCKING_COLUMNS)
    encoded_ddl = (
        "lists array<long>, code array<tinyint>, error double, outline array<tinyint>"
    )
    schema = f"{vectors.schema.toDDL()}, {encoded_ddl}"
    stored = snapshot(vectors.mapInArrow(partial(_encode, index=index), schema)).frame
    home_list = col("lists")[0]
    probes = _promising_visits(stored, index, min_cosine, tile_rows)
    # Rows per node are bounded by the probe count, so this join has no hot keys.
    query_nodes = stored.select(*vectors.columns, home_list.alias("home"))
    queries = skew_aware_join(query_nodes, probes, ["node"], hot=HotKeys())
    members = stored.drop("outline").withColumn("list", home_list)
    search = partial(_search_tile, index=index, min_cosine=min_cosine)
    # Remaining probes are skewed to a few dense lists, so cap tiles at the average partition size.
    partition_rows = max(_BLOCK_ROWS, probes.rows // Limits.of(stored).partitions)
    tiles = snapshot_with_shuffle_cleanup(
        _apply_tiled_kernel(queries, members, search, min(tile_rows, partition_rows))
    ).frame
    forest = tiles.where("node != root").selectExpr("node a", "root b").distinct()
    labelled = with_components(
        nodes.select("node", "first_id", "copies", *_DIGEST_COLUMNS), forest
    ).frame
    degrees = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = expr("copies - 1 + coalesce(links, 0) AS n_links")
    return labelled.join(degrees, "node", "left").select(
        *_DIGEST_COLUMNS, n_links, "component_id"
    )


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.99,
    list_rows: int = 128,
    subspaces: int = 16,
    sample_rows: int = 16_384,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for input rows ``vec_id, embedding, label``.

    Vectors with the same label and length are linked if the index finds the pair and their cosine
    similarity, in double precision, is at least ``min_cosine``. ``component_id`` is the smallest id
    in the connected component, and ``kept`` is true if it equals the row's ``vec_id``.

    The output has one row per input row, so it is empty for empty input. A row has no links if its
    label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Duplicate rows link to each other. Rows with a null ``vec_id`` are included, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored.

    Args:
        recall: Target recall for pairs exactly at the threshold, which sets the number of probes.
            Closer pairs have higher recall.
        list_rows: Target average number of distinct vectors per list, for the largest label.
        sample_rows: Maximum size of the training sample; all vectors are indexed and searched.
        tile_rows: Maximum number of full vectors per side that a task holds. Does not affect
            the result.
    """
    require_positive(list_rows=list_rows, subspaces=subspaces)
    require_positive(sample_rows=sample_rows, tile_rows=tile_rows)
    if not (-1 <= min_cosine <= 1 and 0 <= recall <= 1):
        raise ValueError(
            f"min_cosine or recall is out of range: {min_cosine}, {recall}"
        )
    rows = _prepare_vectors(vectors)
    deduplicated = (
        rows.dropna(subset=_DIGEST_COLUMNS)
        .groupBy(*_DIGEST_COLUMNS, *_BLOCKING_COLUMNS, "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    with temporary_snapshots() as scope:
        with_ids = deduplicated.withColumn("node", monotonically_increasing_id())
        nodes = snapshot_with_shuffle_cleanup(with_ids, dimensions=F.max("dimensions"))
        if nodes.rows:
            max_group_size = (
                nodes.frame.groupBy(*_BLOCKING_COLUMNS)
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            sample = _sample(nodes, sample_rows, seed)
            index = train_index(
                sample, max_group_size // list_rows, subspaces, min_cosine, recall, seed
            )
            clustered = _cluster_nodes(nodes, index, min_cosine, tile_rows)
        else:
            clustered = nodes.frame.selectExpr(
                *_DIGEST_COLUMNS, "copies n_links", "first_id component_id"
            )
        components = scope.keep(snapshot_with_shuffle_cleanup(clustered))
    component_id = coalesce("component_id", "vec_id")
    return skew_aware_join(
        rows.select("vec_id", *_DIGEST_COLUMNS), components, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _count_exact_links(
    queries: pa.Table, members: pa.Table, min_cosine: float
) -> pa.Table:
    vectors = l2_normalize(_to_padded_matrix(members["vector"]))
    member_ids = members["node"].to_numpy()[:, None]
    link_counts = []
    for block in _iter_blocks(queries):
        is_near = (
            vectors @ l2_normalize(_to_padded_matrix(block["vector"])).T >= min_cosine
        )
        link_counts.append(
            (is_near & (member_ids != block["node"].to_numpy())).sum(axis=0)
        )
    return pa.table(
        [queries["node"], queries["node"], np.concatenate(link_counts)],
        schema=_TILE_RESULT_SCHEMA,
    )


def measure_recall(
    vectors: DataFrame,
    components: DataFrame,
    min_cosine: float = MIN_COSINE,
    every: int = 20,
) -> DataFrame:
    """Evaluate ``embedding_components``, returning one row ``true_links, found_links, recall``.

    Each row whose unique id is divisible by ``every`` is compared, in tiles, with all rows that
    share its label. ``recall`` is null if the sampled rows have no links.
    """
    require_positive(every=every)
    valid_vectors = _prepare_vectors(vectors).dropna(
        subset=[*_DIGEST_COLUMNS, "vec_id"]
    )
    members = valid_vectors.selectExpr(
        "bigint(vec_id) AS node", "vector", *_BLOCKING_COLUMNS, "0 AS list"
    )
    queries = members.where(col("node") % every == 0)
    tiles = _apply_tiled_kernel(
        queries, members, partial(_count_exact_links, min_cosine=min_cosine), TILE_ROWS
    )
    exact_counts = tiles.groupBy(col("node").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    totals = exact_counts.join(components, "vec_id").agg(
        coalesce(F.sum("links"), lit(0)).alias("true_links"),
        coalesce(F.sum("n_links"), lit(0)).alias("found_links"),
    )
    return totals.withColumn("recall", try_divide("found_links", "true_links"))
