"""Queries that update a graph and its triangle counts from an edge change log."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.colorings import RandomColoring
from tallymesh.operators import changes
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries import sql
from tallymesh.queries.inputs import backfill, unordered_archive
from tallymesh.sources.archives import split_loads_by_time
from tallymesh.sources.tables import read_table
from tallymesh.storage.graph_table import GraphTable
from tallymesh.streaming.triangles import TriangleCountJob, TriangleEstimateJob

_CHANGES = f"""{sql.EDGES},
changes AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, is_added, changed_at, change_id,
        {sql.utc_date("changed_at")} AS day
    FROM edge_changes WHERE src <> dst AND is_added IS NOT NULL
)"""

_CHANGED_GRAPH = f"""{_CHANGES},
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
),
final AS (
    SELECT src, dst, changed_at FROM edges FULL JOIN deciding USING (src, dst)
    WHERE coalesce(is_added, true)
)"""


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a stored graph in batches ordered by ``received_at``."""
    table = GraphTable(spark, new_output_path(spark, "graph"))
    table.start_from(read_table(spark, data_dir, "graph_edges"))
    changes_df = read_table(spark, data_dir, "edge_changes")
    for batch_name, batch_df in split_loads_by_time(changes_df, "received_at").items():
        table.merge(batch_name, batch_df)
    return table.edges()


CHANGED_GRAPH_SQL = f"WITH {_CHANGED_GRAPH} SELECT src, dst, changed_at FROM final"


def triangle_count_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles created and destroyed by the edge changes."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return changes.triangle_count_update(
        edges_df, read_table(spark, data_dir, "edge_changes")
    )


TRIANGLE_COUNT_UPDATE_SQL = f"""
WITH {_CHANGED_GRAPH},
earlier AS ({sql.triangles_of("edges")}),
later AS ({sql.triangles_of("final")})
SELECT (SELECT count(*) FROM final ANTI JOIN edges USING (src, dst)) AS edges_added,
    (SELECT count(*) FROM edges ANTI JOIN final USING (src, dst)) AS edges_removed,
    (SELECT count(*) FROM earlier) AS triangles_before,
    (SELECT count(*) FROM (FROM later EXCEPT FROM earlier)) AS triangles_created,
    (SELECT count(*) FROM (FROM earlier EXCEPT FROM later)) AS triangles_destroyed,
    (SELECT count(*) FROM later) AS triangles_after"""


def daily_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's edge and triangle counts for each day in the change log."""
    edges_df = read_table(spark, data_dir, "graph_edges")
    return changes.daily_triangle_counts(
        edges_df, read_table(spark, data_dir, "edge_changes")
    )


DAILY_TRIANGLE_COUNTS_SQL = f"""
WITH {_CHANGES},
days AS (SELECT DISTINCT day AS changed_on FROM changes),
deciding AS (
    SELECT changed_on, src, dst, is_added FROM days JOIN changes ON day <= changed_on
    QUALIFY row_number() OVER (
        PARTITION BY changed_on, src, dst ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
daily AS (
    SELECT changed_on, src, dst
    FROM (FROM days, edges) FULL JOIN deciding USING (changed_on, src, dst)
    WHERE coalesce(is_added, true)
),
ever AS (SELECT DISTINCT src, dst FROM daily),
possible AS MATERIALIZED ({sql.triangles_of("ever")}),
found AS (
    SELECT a.changed_on
    FROM possible
    JOIN daily a ON a.src = v1 AND a.dst = v2
    SEMI JOIN daily b ON b.src = v2 AND b.dst = v3 AND b.changed_on = a.changed_on
    SEMI JOIN daily c ON c.src = v1 AND c.dst = v3 AND c.changed_on = a.changed_on
)
SELECT changed_on,
    (SELECT count(*) FROM daily WHERE changed_on = days.changed_on) AS edges,
    (SELECT count(*) FROM found WHERE changed_on = days.changed_on) AS triangles
FROM days"""


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the exact triangle count from a stream of edge changes."""
    job = TriangleCountJob(spark, new_output_path(spark, "triangle-count"))
    job.start_from(read_table(spark, data_dir, "graph_edges"))
    return backfill(job, unordered_archive(spark, data_dir, "edge_changes")).counts()


CHANGED_GRAPH_COUNTS_SQL = f"""
WITH {_CHANGED_GRAPH}
SELECT (SELECT count(*) FROM final) AS edges,
    (SELECT count(*) FROM ({sql.triangles_of("final")})) AS triangles"""


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count of an edge stream from three 8-colour samples."""
    state_dir = new_output_path(spark, "triangle-estimate")
    job = TriangleEstimateJob(spark, state_dir, RandomColoring(8), runs=3)
    return backfill(job, unordered_archive(spark, data_dir, "graph_edges")).estimate()
