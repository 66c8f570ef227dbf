"""Graph partitioning by vertex colour, by colour triple or at random."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallymesh.arguments import require_positive
from tallymesh.functions.colorings import Coloring
from tallymesh.functions.hashing import DEFAULT_SEED, seeded_hash
from tallymesh.functions.wedges import count_local_triangles
from tallymesh.operators.graph import Graph, canonicalize_edges
from tallymesh.operators.triangles import (
    TRIANGLE_VERTICES,
    TriangleSearch,
    sorted_triple,
)
from tallymesh.plans.combining import sum_by_key
from tallymesh.plans.limits import Limits

COLOR_TRIPLE_COLUMNS = ("c1", "c2", "c3")

# Edges are replicated once per subcolour. Above this limit, a join-based search is cheaper.
_MAX_SUBCOLORS = 36

# Approximate number of edges packed into one shuffled row.
_EDGES_PER_CHUNK = 16384


def _vertex_colors(coloring: Coloring, run: int, *vertex_cols: str) -> list[Column]:
    coloring.require_run(run)
    return [coloring.color(col(name), lit(run)) for name in vertex_cols]


def color_edges(records: DataFrame, coloring: Coloring, run: int = 0) -> DataFrame:
    """Add ``src_color`` and ``dst_color``, dropping records with a null endpoint."""
    src_color, dst_color = _vertex_colors(coloring, run, "src", "dst")
    valid_records = records.filter(col("src").isNotNull() & col("dst").isNotNull())
    return valid_records.withColumns({"src_color": src_color, "dst_color": dst_color})


def monochromatic_edges(
    records: DataFrame, coloring: Coloring, run: int = 0
) -> DataFrame:
    """Return ``src, dst, color`` for edges whose endpoints have the same colour.

    About one in ``colors`` edges is kept. The rest are dropped before the deduplication shuffle.
    """
    return (
        color_edges(canonicalize_edges(records), coloring, run)
        .filter(col("src_color") == col("dst_color"))
        .select("src", "dst", col("src_color").alias("color"))
        .distinct()
    )


def edge_partition_id(
    parts: int, seed: int, run: Column, by: Sequence[str] = ()
) -> Column:
    """Hash the canonical edge ``src, dst`` uniformly into ``[0, parts)``, independently per run."""
    hash_inputs = [run.cast("long"), *map(col, [*by, "src", "dst"])]
    return pmod(seeded_hash(seed, "edge part", *hash_inputs), lit(parts)).cast("int")


def partition_edges(
    records: DataFrame, parts: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign edges to reproducible random partitions, returning ``src, dst, part``.

    Edges are deduplicated first, so each is assigned exactly once.
    """
    require_positive(parts=parts)
    edges = canonicalize_edges(records).distinct()
    return edges.withColumn("part", edge_partition_id(parts, seed, lit(0)))


def _replicate_to_triples(edges: DataFrame, coloring: Coloring) -> DataFrame:
    third_color = explode(sequence(lit(0), lit(coloring.colors - 1)))
    colors = [col(name) for name in ("src_color", "dst_color", "third_color")]
    replicated = color_edges(edges, coloring).withColumn("third_color", third_color)
    return replicated.select(*sorted_triple(colors, "c"), *edges.columns)


def replicate_by_color_triple(records: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each edge to every sorted colour triple that contains its endpoint colours.

    Returns ``c1, c2, c3, src, dst``. A triangle is fully contained in the subgraph of its own
    colour triple, so subgraphs can be searched independently.
    """
    return _replicate_to_triples(canonicalize_edges(records).distinct(), coloring)


def _count_by_triple(search: TriangleSearch, coloring: Coloring) -> DataFrame:
    colored = search.corners().withColumns(
        dict(zip(TRIANGLE_VERTICES, _vertex_colors(coloring, 0, *TRIANGLE_VERTICES)))
    )
    triangle_colors = sorted_triple([col(name) for name in TRIANGLE_VERTICES], "c")
    if search.parts:
        colored = colored.filter(
            array(*triangle_colors) == array(*COLOR_TRIPLE_COLUMNS)
        )
    return (
        colored.select(*triangle_colors)
        .groupBy(*COLOR_TRIPLE_COLUMNS)
        .agg(count("*").alias("triangles"))
    )


def _assign_subcolors(
    edges: DataFrame, coloring: Coloring, split_factor: int
) -> DataFrame:
    """Split each colour into ``split_factor`` subcolours and assign them to edge endpoints.

    Returns ``one, other, src, dst``, where ``one <= other`` are the endpoint subcolours.
    """
    subcolors = [
        (color * split_factor + pmod(xxhash64(endpoint), lit(split_factor))).cast("int")
        for endpoint, color in zip(
            ("src", "dst"), _vertex_colors(coloring, 0, "src", "dst")
        )
    ]
    return edges.select(
        least(*subcolors).alias("one"),
        greatest(*subcolors).alias("other"),
        "src",
        "dst",
    )


def _count_subgraph_triangles(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Count a simple graph's triangles by replicating its edges to colour-triple subgraphs.

    Returns ``c1, c2, c3, triangles``. Subgraphs too large for one task are partitioned again: their
    colours are split into *subcolours*, and each subcolour triple is searched independently.
    """
    limits = Limits.of(edges)
    pair_counts = _assign_subcolors(edges, coloring, 1).groupBy("one", "other").count()
    # A subcolour pair within one colour gets twice the share of edges of a pair across two colours.
    agg_exprs = ("sum(count)", "max(if(one = other, 2, 1) * count)")
    ((num_edges, max_pair_size),) = pair_counts.selectExpr(
        *(f"coalesce({expr}, 1)" for expr in agg_exprs)
    ).collect()
    rows_per_task = limits.task_rows
    split_factor = math.ceil(math.sqrt(3 * max_pair_size / rows_per_task))
    num_subcolors = split_factor * coloring.colors
    if num_subcolors > _MAX_SUBCOLORS:
        search = TriangleSearch.of_records(edges)
        return _count_by_triple(
            search.within(
                lambda df: _replicate_to_triples(df, coloring), *COLOR_TRIPLE_COLUMNS
            ),
            coloring,
        )

    def count_matching_triangles(key: tuple, chunks: pa.Table) -> pa.Table:
        def count_in_chunks(table: pa.Table) -> int:
            return count_local_triangles(
                table["ends"].combine_chunks().flatten().to_numpy(), rows_per_task
            )

        num_triangles = count_in_chunks(chunks)
        if key[0] != key[2]:
            num_triangles -= count_in_chunks(chunks.filter(chunks["is_plain"]))
        colors = [
            pa.array([subcolor.as_py() // split_factor], pa.int32()) for subcolor in key
        ]
        return pa.table(
            [*colors, [num_triangles]], [*COLOR_TRIPLE_COLUMNS, "triangles"]
        )

    chunk_id = pmod(
        xxhash64("dst", "src"),
        lit(math.ceil(max_pair_size / split_factor**2 / _EDGES_PER_CHUNK)),
    )
    third_subcolor = explode(sequence(lit(0), lit(num_subcolors - 1)))
    triple = sorted_triple([col(name) for name in ("one", "other", "third")], "c")
    counts = (
        _assign_subcolors(edges, coloring, split_factor)
        .withColumn("piece", chunk_id)
        .repartition(limits.tasks_to_hold(num_edges), "one", "other", "piece")
        .groupBy("one", "other", "piece")
        .agg(flatten(collect_list(array("src", "dst"))).alias("ends"))
        .withColumn("third", third_subcolor)
        .select(*triple, F.expr("one = other AS is_plain"), "ends")
        .repartition(
            limits.tasks_to_hold(num_edges * num_subcolors), *COLOR_TRIPLE_COLUMNS
        )
        .groupBy(*COLOR_TRIPLE_COLUMNS)
        .applyInArrow(
            count_matching_triangles, "c1 int, c2 int, c3 int, triangles long"
        )
    )
    return sum_by_key(COLOR_TRIPLE_COLUMNS, counts.filter("triangles > 0"))


def triangles_by_color_triple(
    records: DataFrame, coloring: Coloring, replicate: bool = False
) -> DataFrame:
    """Return the exact triangle count per sorted colour triple as ``c1, c2, c3, triangles``.

    By default the graph is searched once and the triangles are coloured afterwards. With
    ``replicate``, each colour-triple subgraph is searched independently, which shuffles at least
    ``colors`` times as many edges in exchange for smaller searches. The result is the same.
    """
    coloring.require_run(0)
    if replicate:
        return _count_subgraph_triangles(Graph.of(records).edges.frame, coloring)
    return _count_by_triple(TriangleSearch.of_records(records), coloring)


def exact_triangles_by_colors(
    records: DataFrame, coloring: Coloring, replicate: bool = False
) -> DataFrame:
    """Sum ``triangles`` over colour triples into one row. The total is the same for any colouring."""
    return sum_by_key(
        (), triangles_by_color_triple(records, coloring, replicate).select("triangles")
    )


def _subgraph_sizes(edges: DataFrame, coloring: Coloring, min_colors: int) -> DataFrame:
    """Return ``colors, c1, c2, c3, edges`` for a simple graph, without building the subgraphs."""
    num_colors = col("colors")
    expanded = edges.withColumn(
        "colors", explode(sequence(lit(min_colors), lit(coloring.colors)))
    )
    endpoint_colors = (
        coloring.color_among(col(endpoint), num_colors) for endpoint in ("src", "dst")
    )
    colored = expanded.select(num_colors, *endpoint_colors).toDF(
        "colors", "one", "other"
    )
    pair_counts = colored.groupBy("colors", "one", "other").agg(
        count("*").alias("edges")
    )
    replicated = pair_counts.withColumn(
        "third", explode(sequence(lit(0), col("colors") - 1))
    )
    triple = sorted_triple([col(name) for name in ("one", "other", "third")], "c")
    return sum_by_key(
        ["colors", *COLOR_TRIPLE_COLUMNS], replicated.select("colors", *triple, "edges")
    )


def max_subgraph_sizes(edges: DataFrame, coloring: Coloring) -> dict[int, int]:
    """Map each colour count up to ``coloring.colors`` to the edge count of its largest subgraph.

    ``edges`` must form a simple graph.
    """
    color_counts = range(1, coloring.colors + 1)
    sizes = _subgraph_sizes(edges, coloring, 1)
    return dict.fromkeys(color_counts, 0) | dict(
        sizes.groupBy("colors").max("edges").collect()
    )


def subgraph_counts(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``c1, c2, c3, edges, triangles`` for a simple graph, searching subgraphs separately."""
    sizes = _subgraph_sizes(edges, coloring, coloring.colors).drop("colors")
    return sum_by_key(
        COLOR_TRIPLE_COLUMNS,
        sizes,
        triangles_by_color_triple(edges, coloring, replicate=True),
    )
