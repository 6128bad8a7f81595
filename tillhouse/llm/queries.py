"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    EOS_TOKEN_ID,
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.mixing import schedule_sources
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic

_QUALITY_THRESHOLD = 0.3
_QUERY_ID_STEP = 50
_NUM_NEIGHBOURS = 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    flagged = flag_toxic(docs, read_training_labels(spark, data_dir, "toxic"))
    return flagged.select(
        *_prediction_columns("toxic", DEFAULT_THRESHOLD),
        "lang",
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold for training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return scores.select(*_prediction_columns("quality", _QUALITY_THRESHOLD))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _QUERY_ID_STEP == 0)
    return find_nearest_neighbours(vectors, queries, _NUM_NEIGHBOURS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the result."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mixture weighted by the square root of source size."""
    return schedule_sources(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _prediction_columns(label: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        is_held_out(label).alias("held_out"),
        F.col("score"),
        predicted,
    ]
