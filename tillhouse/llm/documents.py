"""Shared helpers for selecting document columns and filtering documents by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import force_shuffle_join
from tillhouse.operators.ranking import top_n_per_group


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a hash of id and text that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(doc_id(), text_bytes()).alias("row_key")


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Semi-join ``docs`` to ``keys_df`` on ``doc_id`` and ``row_key``, preserving all columns.

    If ``once`` is set, deduplicate on id and text, keeping the row whose JSON form sorts first.
    """
    # Use plain, non-null key columns so that the join and the deduplication share one shuffle.
    join_keys = ["number", "row_key"]
    id_col = F.coalesce(doc_id(), F.lit(0)).alias("number")
    rows = docs.select(id_col, row_key(), F.struct("*").alias("row"))
    rows = rows.join(
        force_shuffle_join(keys_df.select(id_col, "row_key")), join_keys, "left_semi"
    )
    if once:
        rows = top_n_per_group(
            rows, join_keys, [F.to_json(F.col("row").dropFields("text"))], 1
        )
    return rows.select("row.*")
