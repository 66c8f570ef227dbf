"""Predict whether proposed links will be accepted, based on the triangles they would close."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, sqrt

from tallymesh.functions.arithmetic import ratio
from tallymesh.models.classifier import train_and_score
from tallymesh.operators.closure import closing_triangles
from tallymesh.operators.graph import is_valid_edge


def link_features() -> dict[str, Column]:
    """Return direction-independent feature expressions over ``closing_triangles`` output."""
    common_neighbors = col("common_neighbors")
    union_size = col("min_degree") + col("max_degree") - common_neighbors
    return {
        "closes_a_triangle": common_neighbors > 0,
        "log_common_neighbors": log1p(common_neighbors),
        "root_jaccard": sqrt(coalesce(ratio(common_neighbors, union_size), lit(0.0))),
        "log_min_degree": log1p("min_degree"),
        "log_max_degree": log1p("max_degree"),
        "is_edge": col("is_edge"),
    }


def score_proposed_links(
    records: DataFrame, pairs: DataFrame, held_out_from: date, model_path: str
) -> DataFrame:
    """Return ``pair_id, common_neighbors, link_score`` for each pair with distinct endpoints.

    ``pairs`` has ``pair_id, src, dst, proposed_on, linked``. Labels dated ``held_out_from`` or
    later are used only for the evaluation metrics saved with the model.
    """
    scored = train_and_score(
        closing_triangles(records, pairs.filter(is_valid_edge())),
        link_features(),
        label="linked",
        is_held_out=col("proposed_on") >= lit(held_out_from),
        score="link_score",
        path=model_path,
    )
    return scored.select("pair_id", "common_neighbors", "link_score")
