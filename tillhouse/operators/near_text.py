"""Link strings at edit distance one without pairwise comparison.

Two distinct strings are one edit apart if and only if both match a pattern "prefix, at most one
character, suffix". All strings that match a pattern are mutually linked, so linking each to the
smallest node connects them with only one edge per string.

Enumerating every pattern takes time quadratic in the string length. Each string is therefore
first split into about sqrt(length) blocks, and patterns are generated for a block only if another
string is identical outside that block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialise, repartition_for_parallelism


def find_one_edit_links(
    df: DataFrame, id_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges connecting all strings one inserted, deleted or substituted code point apart.

    Args:
        df: One row per distinct ``group_cols`` and ``text_col``, none of which may be null.
        id_col: The node ID column, which identifies a row.
        text_col: The string column to compare in full.
        group_cols: Columns that must be equal for two rows to be linked.
    """
    blocks_df = materialise(
        _build_blocks(
            repartition_for_parallelism(df, id_col), id_col, text_col, group_cols
        )
    )
    shared_df = (
        blocks_df.groupBy("context")
        .count()
        .filter(F.col("count") > 1)
        .select("context")
    )
    block = F.col("block")
    cut = F.col("cut")
    skipped = F.col("skipped")
    patterns_df = (
        lookup(blocks_df, shared_df, "context", "left_semi")
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(block) - skipped)))
        .withColumn(
            "rest", F.concat(F.left(block, cut), F.substr(block, cut + skipped + 1))
        )
    )
    # Strings matching a pattern differ in one character, so the alphabet size bounds each list.
    matches_df = patterns_df.groupBy("context", "cut", "rest").agg(
        F.collect_list(id_col).alias("nodes")
    )
    return (
        matches_df.filter(F.size("nodes") > 1)
        .withColumn("linked_to", F.array_min("nodes"))
        .select(F.explode("nodes").alias(id_col), "linked_to")
    )


def _build_blocks(
    df: DataFrame, id_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Split each string into blocks, with a digest of everything outside the block as ``context``.

    Each string is processed twice: as the longer side of a pair, whose differing character is
    ``skipped``, and as the shorter side, which is split as if it were one character longer.
    """
    text = F.col(text_col)
    length = F.length(text) + 1 - F.col("skipped")
    block_size = F.ceil(F.sqrt(length)).cast("int")
    start = F.col("start")
    suffix_length = F.greatest(length - start - block_size, F.lit(0))
    prefix = F.left(text, start)
    suffix = F.right(text, suffix_length)
    context = _digest(*map(F.col, group_cols), length, prefix, suffix)
    return (
        df.withColumn("skipped", F.explode(F.lit([0, 1])))
        .filter(length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, block_size)))
        .select(
            id_col,
            "skipped",
            context.alias("context"),
            F.substr(text, start + 1, F.length(text) - start - suffix_length).alias(
                "block"
            ),
        )
    )


def _digest(*cols: Column) -> Column:
    strings = [col.cast("string") for col in cols]
    length_prefixed = F.concat_ws(":", *map(F.octet_length, strings), *strings)
    return F.unhex(F.sha2(length_prefixed, 256))
