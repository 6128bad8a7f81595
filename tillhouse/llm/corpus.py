"""Corpus folder readers and settings shared by the predefined jobs.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Maps each label to (number of folds, index of the holdout fold).
_HOLDOUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out(label: str) -> Column:
    """Check whether a document is in the label's evaluation holdout set. Null ids never are."""
    num_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(label))
    return labels.select("doc_id", F.col(label).alias("label"))
