"""Predefined jobs for the corpus operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from tallymesh.llm.embedding_dedup import embedding_components
from tallymesh.llm.katz import fit_katz, score_katz
from tallymesh.llm.language import fit_language_model, identify_language
from tallymesh.llm.mixing import Level, Mixture, mix_sources
from tallymesh.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tallymesh.llm.quality import fit_quality_model, score_quality
from tallymesh.llm.sharding import assign_shards, shard_for_key
from tallymesh.llm.simhash import simhash_components
from tallymesh.llm.spotsigs import spot_components
from tallymesh.llm.suffix_dedup import find_passages, remaining_bytes
from tallymesh.llm.texts import utf8
from tallymesh.sources.tables import table_path

SHARDS = 16

# Default mixture config. Documents have no domain column, so the domain is derived from the source.
# Unlisted sources default to web.
DOMAIN_SOURCES = {
    "books": ["src10", "src11", "src12", "src13", "src14"],
    "articles": ["src15", "src16", "src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "articles": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash_components(read_corpus_table(spark, data_dir))
    return components.withColumns(
        {
            "fingerprint": lpad(lower(F.hex("fingerprint")), 16, "0"),
            "kept": col("doc_id") == col("component_id"),
        }
    )


def round_trip_checksums() -> list[Column]:
    """Build token count and checksum columns from a round trip's ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report checksums of both results."""
    model = load_piece_model()
    encoded = encode_pieces(read_corpus_table(spark, data_dir), model)
    return decode_pieces(encoded, model).select("doc_id", *round_trip_checksums())


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 1)
    model = fit_katz(docs.filter(~held_out))
    return score_katz(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one shard were added."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def _total_span_bytes(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate span statistics and a checksum of the remaining text for each document.

    ``n_removed``, ``n_spans`` and the checksum cover duplicates of at least 400 bytes. The last two
    columns also include duplicate passages of over 50 words, regardless of their size in bytes.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_passages(docs, byte_spans=True).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        _total_span_bytes("byte_spans").alias("n_removed"),
        size("byte_spans").cast("long").alias("n_spans"),
        sha2(remaining_bytes("text", "byte_spans"), 256).alias("kept_sha256"),
        _total_span_bytes("spans").alias("n_passage_bytes"),
        (size("spans") > 0).alias("has_repeated_passage"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster among vectors with the same label."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def source_domain() -> Column:
    """Map a document's source to its domain using ``DOMAIN_SOURCES``, defaulting to web."""
    source = col("source")
    cases = (
        when(source.isin(sources), domain) for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit("web"))


def standard_levels() -> list[Level]:
    """Return levels with fixed domain and language weights, and sources weighted by sqrt(size)."""
    return [
        Level(source_domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        Level("source", size_exponent=0.5),
    ]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with one row per document and epoch, up to two epochs."""
    mixture = Mixture(standard_levels(), max_epochs=2)
    mixed = mix_sources(read_corpus_table(spark, data_dir), mixture)
    leaf_cols = [source_domain().alias("domain"), "lang", "source"]
    return mixed.select("doc_id", *leaf_cols, "epoch", "n_tokens", "leaf_budget")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and near-duplicate cluster."""
    return spot_components(read_corpus_table(spark, data_dir))
