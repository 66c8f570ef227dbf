"""The standard tables of a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_lines": "file_name string, line string",
    "graph_edges": "src long, dst long",
    "keyed_edges": "graph_id long, src long, dst long",
    "edge_changes": (
        "change_id long, src long, dst long, is_added boolean, "
        "changed_at timestamp, received_at timestamp"
    ),
    "vertex_labels": "vertex long, is_spam boolean, reviewed_on date",
    "candidate_pairs": "pair_id long, src long, dst long, proposed_on date, linked boolean",
    "item_lines": "line_id long, batch_time timestamp, line string",
    "item_arrivals": (
        "arrival_id long, port int, item long, sent_at timestamp, received_at timestamp"
    ),
    "item_probes": "probe_id long, item long",
    "sketch_settings": (
        "setting_id long, sketch_depth int, sketch_width int, "
        "range_left long, range_right long, top_k int, port int"
    ),
    "sketch_hashes": "row_id long, a long, b long, c long, d long",
    "lineitem": "l_orderkey long, l_partkey long, l_suppkey long",
}

# Columns that sort item_lines in arrival order.
LINE_ORDER = ("batch_time", "line_id")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
