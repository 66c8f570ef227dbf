"""Models trained on triangle features. Each is saved under ``path`` with its holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.models.links import score_proposed_links
from tallymesh.models.spam import score_spam_vertices
from tallymesh.plans.scratch import new_output_path
from tallymesh.queries.inputs import HOLDOUT_START
from tallymesh.sources.tables import read_table


def spam_vertex_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a spam classifier on degree and triangle features, and score every vertex."""
    return score_spam_vertices(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "vertex_labels"),
        HOLDOUT_START,
        path or new_output_path(spark, "spam-model"),
    )


def triangle_closure_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a model to predict link acceptance, and score all candidate pairs."""
    return score_proposed_links(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "candidate_pairs"),
        HOLDOUT_START,
        path or new_output_path(spark, "link-model"),
    )
