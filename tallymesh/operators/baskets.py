"""Count triangles in a co-occurrence graph, where items are adjacent if they share a basket.

A basket of ``n`` items produces about ``n**2 / 2`` edges, so very large baskets are kept implicit.
Items in exactly the same implicit baskets form an equivalence *class*. All items in a class are
adjacent, as are the items of two classes that share a basket, so their triangles are counted on the
much smaller weighted class graph. Only the remaining baskets are expanded into explicit edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.arithmetic import pair_count, integer_divide, decimal_product
from tallymesh.operators.graph import Graph, join_vertex_attribute, canonical_endpoints
from tallymesh.operators.triangles import (
    TRIANGLE_VERTICES,
    TRIANGLE_EDGES,
    TriangleSearch,
    graph_size,
)
from tallymesh.plans.combining import union_by_name
from tallymesh.plans.pairs import BLOCK_SIZE, pairs_within_groups
from tallymesh.plans.scratch import Sized, Snapshot, snapshot
from tallymesh.plans.skew import HotKeys, skew_aware_join

# Number of item triangles per class-graph triangle. A vertex with a weight is a class; otherwise it
# is an item. An edge with a count represents that many explicit edges; otherwise it is implicit.
_ITEM_TRIANGLES_SQL = """
CASE
    WHEN low_weight IS NULL THEN if(mid_high IS NULL, low_mid * low_high, 0)
    WHEN mid_weight IS NULL THEN if(low_high IS NULL, low_mid * mid_high, 0)
    WHEN high_weight IS NULL THEN if(low_mid IS NULL, low_high * mid_high, 0)
    WHEN low_high IS NULL AND mid_high IS NULL
        THEN coalesce(low_mid, low_weight * mid_weight) * high_weight
    WHEN low_mid IS NULL AND mid_high IS NULL THEN low_high * mid_weight
    WHEN low_mid IS NULL AND low_high IS NULL THEN mid_high * low_weight
END AS triangles"""


def _small_basket_edges(basket_items: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges for baskets known to be small. Edges are not deduplicated."""
    by_basket = basket_items.repartition("basket").groupBy("basket")
    baskets = by_basket.agg(sort_array(collect_set("item")).alias("items"))
    dst_items = F.slice("items", col("index") + 2, size("items"))
    exploded = baskets.select("items", posexplode("items").alias("index", "src"))
    return exploded.select("src", explode(dst_items).alias("dst"))


def _large_basket_edges(
    basket_members: DataFrame, member_col: str, block_size: int
) -> DataFrame:
    """Return ``src, dst`` edges from distinct membership rows that include the basket ``size``."""
    members = basket_members.select("basket", "size", member_col).toDF(
        "group", "size", "member"
    )
    return (
        pairs_within_groups(members, block_size).toDF("src", "dst").filter("src < dst")
    )


def _basket_set_fingerprint() -> Column:
    """Aggregate an item's set of baskets, of any size, into a 128-bit fingerprint."""
    hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    return struct(*hashes).alias("signature")


def _choose_implicit_threshold(basket_items: DataFrame) -> int:
    """Return the power-of-two size threshold for implicit baskets that yields the fewest pairs."""
    tiered = basket_items.withColumn("tier", floor(log2("size")))
    explicit_costs = dict(
        tiered.groupBy("tier").agg(F.sum(col("size").cast("double"))).collect()
    )
    if len(explicit_costs) == 1:
        return 2 ** min(explicit_costs)
    candidates = tiered.withColumn("cut", explode(lit(list(explicit_costs)))).filter(
        "tier >= cut"
    )
    with_signatures = candidates.join(
        candidates.groupBy("item", "cut").agg(_basket_set_fingerprint()),
        ["item", "cut"],
    )
    class_counts = with_signatures.groupBy("cut", "basket").agg(
        count_distinct("signature").alias("classes")
    )
    implicit_costs = dict(
        class_counts.groupBy("cut").agg(F.sum(F.pow("classes", 2))).collect()
    )
    costs = {
        cutoff: implicit_costs[cutoff]
        + sum(explicit_costs[t] for t in explicit_costs if t < cutoff)
        for cutoff in explicit_costs
    }
    return 2 ** min(costs, key=costs.get)


def _count_implicit_edges_and_triangles(
    classes: Sized, class_edges: DataFrame, explicit_edges: DataFrame
) -> list[DataFrame]:
    """Return partial counts of implicit edges and of triangles with at least one implicit edge.

    ``class_edges`` connects classes. ``explicit_edges`` holds the remaining edges between items,
    with the class of each endpoint. Class ids are negative; an item without a class has class 0.
    """
    weight = col("weight")
    src_weight = col("src_weight")
    dst_weight = col("dst_weight")
    triple_count = integer_divide(decimal_product(pair_count(weight), weight - 2), 3)
    intra_class_counts = classes.frame.select(
        pair_count(weight).alias("edges"), triple_count.alias("triangles")
    )
    inter_class_counts = join_vertex_attribute(class_edges, classes, "weight").select(
        (src_weight * dst_weight).alias("edges"),
        (
            pair_count(src_weight) * dst_weight + pair_count(dst_weight) * src_weight
        ).alias("triangles"),
    )

    # Add explicit edges to the class graph, counted per (item, adjacent class) and per class pair.
    endpoints = explicit_edges.selectExpr(
        "stack(2, src, dst_class, dst, src_class) AS (item, src)"
    )
    item_class_counts = snapshot(
        endpoints.filter("src < 0").groupBy("item", "src").count()
    ).frame
    surrogate_id = monotonically_increasing_id().alias("dst")
    item_ids = snapshot(
        item_class_counts.select("item").distinct().select("item", surrogate_id)
    )
    cross_class_edges = explicit_edges.filter("src_class < 0 AND dst_class < 0")
    by_class_pair = cross_class_edges.groupBy(
        *canonical_endpoints("src_class", "dst_class")
    )
    edge_counts = snapshot(
        union_by_name(
            skew_aware_join(item_class_counts, item_ids, ["item"]).drop("item"),
            by_class_pair.count(),
        )
    )

    search = TriangleSearch.of(
        Graph(union_by_name(class_edges, edge_counts.frame.drop("count")))
    )
    symmetric_counts = edge_counts.frame.selectExpr(
        "stack(2, src, dst, dst, src)", "count"
    )
    triangles = search.corners()
    hubs = search.degrees.hubs
    for edge_col in TRIANGLE_EDGES:
        src_col, dst_col = edge_col.split("_")
        counts = Sized(
            symmetric_counts.toDF(src_col, dst_col, edge_col), 2 * edge_counts.rows
        )
        triangles = skew_aware_join(
            triangles, counts, [dst_col], "left", hubs, also_on=[src_col]
        )
    for vertex_col in TRIANGLE_VERTICES:
        weights = classes.renamed(vertex=vertex_col, weight=f"{vertex_col}_weight")
        triangles = skew_aware_join(triangles, weights, [vertex_col], "left", hubs)
    item_class_triangles = item_class_counts.select(
        pair_count(col("count")).alias("triangles")
    )
    return [
        intra_class_counts,
        inter_class_counts,
        item_class_triangles,
        triangles.selectExpr(_ITEM_TRIANGLES_SQL),
    ]


def _graph_size_with_implicit_baskets(
    explicit_edges: DataFrame, implicit_items: DataFrame, block_size: int
) -> DataFrame:
    signatures = snapshot(
        implicit_items.groupBy("item").agg(_basket_set_fingerprint())
    ).frame
    class_weights = signatures.groupBy("signature").agg(count("*").alias("weight"))
    classes = snapshot(
        class_weights.withColumn("class", -1 - monotonically_increasing_id())
    )
    item_classes = snapshot(
        skew_aware_join(signatures, classes, ["signature"]).select("item", "class")
    )

    basket_classes = snapshot(
        skew_aware_join(implicit_items, item_classes, ["item"])
        .select("basket", "class")
        .distinct()
    )
    sizes = basket_classes.frame.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = skew_aware_join(
        basket_classes.frame, Sized(sizes, basket_classes.rows), ["basket"]
    )
    class_edges = snapshot(
        _large_basket_edges(with_sizes, "class", block_size).distinct()
    ).frame

    edges_with_classes = join_vertex_attribute(
        snapshot(explicit_edges).frame, item_classes.renamed(item="vertex"), "class"
    )
    lower = least("src_class", "dst_class")
    upper = greatest("src_class", "dst_class")
    candidate_edges = edges_with_classes.filter(
        "src_class <> dst_class OR src_class = 0"
    )
    candidate_edges = candidate_edges.withColumns({"lower": lower, "upper": upper})
    class_pairs = Sized(class_edges.toDF("lower", "upper"), class_edges.count())
    graph = Graph(
        skew_aware_join(candidate_edges, class_pairs, ["lower", "upper"], "anti").drop(
            "lower", "upper"
        )
    )

    implicit_only_items = item_classes.frame.join(
        graph.degrees.table.frame, expr("item = vertex"), "anti"
    )
    return graph_size(
        TriangleSearch.of(graph),
        implicit_only_items.selectExpr("1 AS vertices"),
        *_count_implicit_edges_and_triangles(
            classes.select("class AS vertex", "weight"), class_edges, graph.edges.frame
        ),
    )


def cooccurrence_triangles(
    df: DataFrame, basket: str, item: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row of ``vertices, edges, triangles`` counts for the item co-occurrence graph.

    Items must be integers. A basket with more than ``block_size`` distinct items is large. Any
    number of large baskets may be kept implicit; the rest are split into blocks of about
    ``block_size`` items. The result is exact either way.
    """
    require_positive(block_size=block_size)
    basket_items = df.select(
        col(basket).alias("basket"), col(item).cast("long").alias("item")
    )
    basket_items = basket_items.dropna()

    def find_large_baskets(items_df: DataFrame) -> Snapshot:
        sizes = items_df.groupBy("basket").agg(count("*").alias("size"))
        return snapshot(sizes.filter(col("size") > block_size))

    # A cheap row count usually rules out large baskets. Duplicates can inflate it, so deduplicate
    # and recount if any are found.
    large_baskets = find_large_baskets(basket_items)
    if large_baskets.rows:
        basket_items = snapshot(basket_items.distinct()).frame
        large_baskets = find_large_baskets(basket_items)
    if not large_baskets.rows:
        return graph_size(
            TriangleSearch.of_records(snapshot(_small_basket_edges(basket_items)).frame)
        )

    hot_keys = HotKeys.among(large_baskets.frame, ["basket"], "size")
    large_basket_items = snapshot(
        skew_aware_join(basket_items, large_baskets, ["basket"], hot=hot_keys)
    ).frame
    is_implicit = col("size") >= _choose_implicit_threshold(large_basket_items)
    explicit_edges = union_by_name(
        _small_basket_edges(
            skew_aware_join(basket_items, large_baskets, ["basket"], "anti", hot_keys)
        ),
        _large_basket_edges(
            large_basket_items.filter(~is_implicit), "item", block_size
        ),
    )
    return _graph_size_with_implicit_baskets(
        explicit_edges.distinct(), large_basket_items.filter(is_implicit), block_size
    )
