"""Queries that load, clean, profile and partition edge lists."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.colorings import AffineColoring
from tallymesh.operators import graph, subgraphs
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.inputs import (
    COLORING_COEFFICIENTS,
    restore_edge_files,
    write_and_reload,
)
from tallymesh.sources.streams import read_line_stream
from tallymesh.sources.tables import read_table
from tallymesh.sources.text import validate_edge_lines
from tallymesh.streaming.ingest import EdgeTable

_PARSED_LINES = f"""
SELECT file_name, line,
    {sql.parse_long("split_part(line, ',', 1)")} AS src,
    {sql.parse_long("split_part(line, ',', 2)")} AS dst,
    src IS NOT NULL AND dst IS NOT NULL AS is_record
FROM edge_lines"""


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edge text files into a typed table and quarantine malformed lines."""
    table = EdgeTable(spark, new_output_path(spark, "edge-records"))
    table.load(read_line_stream(spark, restore_edge_files(spark, data_dir)))
    return table.records()


EDGE_RECORDS_SQL = f"SELECT file_name, src, dst FROM ({_PARSED_LINES}) WHERE is_record"


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per edge file and report whether a strict load would pass."""
    return validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_VALIDATION_SQL = rf"""
SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (is_record) AS edge_records,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND NOT contains(line, ',')) AS short_lines,
    count(*) FILTER (NOT is_record AND contains(line, ',')) AS bad_number_lines,
    bool_and(is_record) AS loadable
FROM (SELECT *, regexp_full_match(line, '[ \t]*') AS is_blank FROM ({_PARSED_LINES}))
GROUP BY file_name"""


def count_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an edge table's rows with null endpoints, self-loops, duplicates and distinct edges."""
    return graph.count_edges(read_table(spark, data_dir, "graph_edges"))


EDGE_COUNTS_SQL = f"""
WITH {sql.GRAPH}
SELECT count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
    count(*) FILTER (src IS NOT NULL AND dst IS NOT NULL) AS edge_records,
    count(*) FILTER (src = dst) AS self_loops,
    (SELECT count(*) FROM edges) AS edges,
    count(*) FILTER (src <> dst) - (SELECT count(*) FROM edges) AS repeated_records,
    (SELECT count(*) FROM degrees) AS vertices
FROM graph_edges"""


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw edge records into a simple undirected graph and write it to Parquet."""
    return write_and_reload(
        graph.simple_edges(read_table(spark, data_dir, "graph_edges")), "simple-edges"
    )


SIMPLE_EDGES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS records
FROM graph_edges WHERE src <> dst GROUP BY 1, 2"""


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's adjacency list, sorted ascending and split into blocks of 1000."""
    return graph.adjacency(read_table(spark, data_dir, "graph_edges"), block_size=1000)


ADJACENCY_SQL = f"""
WITH {sql.GRAPH},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1) // 1000 AS block
    FROM neighbors
)
SELECT vertex, block::INT AS block_no, degree, list(neighbor ORDER BY neighbor) AS neighbors
FROM placed JOIN degrees USING (vertex) GROUP BY ALL"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and wedges (two-edge paths) for each degree."""
    return graph.degree_distribution(read_table(spark, data_dir, "graph_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.GRAPH}
SELECT degree, count(*) AS vertices, count(*) * degree * (degree - 1) // 2 AS wedges
FROM degrees GROUP BY degree"""


def color_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one of 4 colours to each endpoint of every edge record, using fixed coefficients."""
    coloring = AffineColoring(4, COLORING_COEFFICIENTS)
    return subgraphs.color_edges(read_table(spark, data_dir, "graph_edges"), coloring)


COLORED_EDGES_SQL = f"""
SELECT src, dst, {sql.color("src", 4)} AS src_color, {sql.color("dst", 4)} AS dst_color
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph by keeping the edges whose endpoints share one of 4 colours."""
    coloring = AffineColoring(4, COLORING_COEFFICIENTS)
    return subgraphs.monochromatic_edges(
        read_table(spark, data_dir, "graph_edges"), coloring
    )


MONOCHROMATIC_EDGES_SQL = f"""
WITH {sql.EDGES}
SELECT src, dst, {sql.color("src", 4)} AS color FROM edges WHERE color = {sql.color("dst", 4)}"""


def partition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the edges into 4 subgraphs using a reproducible random assignment."""
    return subgraphs.partition_edges(
        read_table(spark, data_dir, "graph_edges"), parts=4
    )


def replicate_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate edges into overlapping subgraphs, one per colour triple, using 3 colours."""
    coloring = AffineColoring(3, COLORING_COEFFICIENTS)
    return subgraphs.replicate_by_color_triple(
        read_table(spark, data_dir, "graph_edges"), coloring
    )


COLOR_TRIPLE_SUBGRAPHS_SQL = f"""
WITH {sql.EDGES},
copies AS (
    SELECT src, dst, list_sort([{sql.color("src", 3)}, {sql.color("dst", 3)}, third]) AS triple
    FROM (SELECT *, unnest([0, 1, 2]) AS third FROM edges)
)
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, src, dst FROM copies"""
