"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output, and texts are processed in full regardless of length.
"""

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from tallymesh.llm.mixing import Mixture, mix_sources
from tallymesh.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tallymesh.llm.quality import THRESHOLD, fit_quality_model, quality_score
from tallymesh.llm.queries import (
    round_trip_checksums,
    read_corpus_table,
    standard_levels,
)
from tallymesh.llm.simhash import drop_near_duplicates
from tallymesh.llm.suffix_dedup import find_passages, remaining_text
from tallymesh.plans.scratch import new_output_path, temporary_snapshots
from tallymesh.storage import files

# Fraction of the deduplicated corpus, by word count, to sample into the mixture.
MIXTURE_FRACTION = 0.8

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as an ``original`` struct, to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("original"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null and blank texts are kept if most labels are positive. With no labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= THRESHOLD)


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents that become blank.

    A passage qualifies if it has more than 50 words of any length, or at least 400 bytes.
    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    passages_df = find_passages(_select_with_original_row(docs, "doc_id", "text"))
    cleaned_df = passages_df.select(
        "original", "spans", remaining_text("original.text", "spans").alias("rest")
    )
    original = col("original")
    has_repeats = size("spans") > 0
    updated_row = original.withField("text", col("rest")).withField(
        "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
    )
    rows = when(~has_repeats, array(original)).when(
        col("rest").rlike(r"\S"), array(updated_row)
    )
    return cleaned_df.select(inline(rows))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture without replacement, excluding texts with no words."""
    mixture = Mixture(standard_levels(), fraction=MIXTURE_FRACTION, max_epochs=1)
    mixed_df = mix_sources(
        _select_with_original_row(docs, "doc_id", "text", "lang", "source"), mixture
    )
    return mixed_df.select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ``ids`` with round-trip checksums. Null texts have no tokens."""
    model = load_piece_model()
    decoded_df = decode_pieces(encode_pieces(docs, model), model)
    return decoded_df.select("doc_id", *round_trip_checksums(), "ids", "lang", "source")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", sample_mixture),
    ("sentencepiece", tokenize),
]


def _is_finished(spark: SparkSession, stage_dir: str) -> bool:
    return files.is_file(spark, f"{stage_dir}/_SUCCESS")


def _resolve_stage_dir(spark: SparkSession, output_dir: str, stage_name: str) -> str:
    """Return the stage's completed directory or an unused one, leaving failed attempts intact."""
    attempt_dirs = (
        f"{output_dir}/{stage_name}.{retry}" if retry else f"{output_dir}/{stage_name}"
        for retry in count()
    )
    return next(
        path
        for path in attempt_dirs
        if _is_finished(spark, path) or not files.exists(spark, path)
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each to its own directory under ``output_dir``.

    Args:
        resume: Skip stages already completed in ``output_dir`` by a run over the same tables.
            If false, existing stage output in ``output_dir`` raises ``FileExistsError``.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    if not resume and any(
        files.exists(spark, f"{output_dir}/{name}") for name, _ in STAGES
    ):
        raise FileExistsError(
            f"{output_dir} holds another run; resume it or choose a new folder"
        )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = _resolve_stage_dir(spark, output_dir, name)
        if not _is_finished(spark, stage_dir):
            with temporary_snapshots():
                stage(spark, docs, sf_dir).write.option(
                    _SUCCESS_MARKER_CONF, True
                ).parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline under ``spark-submit`` and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder under which each stage is written")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages finished earlier"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    tokenized_df = run(spark, args.tables, args.output, args.resume)
    doc_count, token_count = tokenized_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()
