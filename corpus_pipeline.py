"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Its result is materialised as Parquet in shared
storage and read back, so an executor failure recomputes at most part of one stage. See each
stage's operator for how it handles nulls, duplicate rows and extra columns.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    EOS_TOKEN_ID,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import assemble_sequences, pack_documents, pad_sequences
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.runtime import materialise, releasing_shuffles


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reach their language's toxicity threshold, as learnt from ``labels``."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir, "toxic"))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, and drop excess documents."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into token id chunks, preserving source proportions in every sequence."""
    return pack_documents(docs, tokenizer_path(), EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialise(result)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training sequences of a corpus folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="must not exist yet")
    parser.add_argument(
        "--pad-id", type=int, default=EOS_TOKEN_ID, help="fills up the last sequence"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    sequences = assemble_sequences(run(spark, options.corpus))
    pad_sequences(sequences, options.pad_id).write.parquet(options.output)


if __name__ == "__main__":
    main()
