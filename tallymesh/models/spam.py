"""Detect spam vertices, which link at random and so have low clustering coefficients."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, sqrt

from tallymesh.models.classifier import train_and_score
from tallymesh.operators.clustering import vertex_clustering


def spam_features() -> dict[str, Column]:
    """Return feature expressions over ``vertex_clustering`` output."""
    return {
        "log_degree": log1p("degree"),
        "log_triangles": log1p("triangles"),
        "root_clustering": sqrt(coalesce("clustering", lit(0.0))),
        "in_no_triangle": col("triangles") == 0,
    }


def score_spam_vertices(
    records: DataFrame, labels: DataFrame, held_out_from: date, model_path: str
) -> DataFrame:
    """Return ``vertex, degree, triangles, spam_score`` for each vertex with an edge or a label.

    ``labels`` has ``vertex, is_spam, reviewed_on``, one row per vertex. Labels dated
    ``held_out_from`` or later are used only for the evaluation metrics saved with the model.
    """
    vertices = vertex_clustering(records).join(labels, "vertex", "full")
    scored = train_and_score(
        vertices.fillna(0, ["degree", "triangles"]),
        spam_features(),
        label="is_spam",
        is_held_out=col("reviewed_on") >= lit(held_out_from),
        score="spam_score",
        path=model_path,
    )
    return scored.select("vertex", "degree", "triangles", "spam_score")
