"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import checkpoint, materialise

MOST_BROADCAST_ROWS = 250_000

_KEY_RANGES = 64

# Each Bloom filter row has 16 64-bit words. With six keys per word and four bits per key, the
# false positive rate is below 2%.
_BLOOM_WORDS_PER_ROW = 16
_BLOOM_KEYS_PER_ROW = 6 * _BLOOM_WORDS_PER_ROW
_BLOOM_NUM_HASHES = 4


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join unaggregated, possibly skewed facts to a dimension with one row per key.

    No broadcast is forced: Spark broadcasts the dimension only if its size is below the
    session's threshold. Otherwise it shuffles, and adaptive query execution splits skewed
    partitions. That requires both sides to come directly from a shuffle, which is not the case
    for a dimension just deduplicated on the key. Adding the key's hash to the join keys forces
    that shuffle.
    """
    hash_col = {"_key_hash": F.xxhash64(key)}
    joined_df = fact_df.withColumns(hash_col).join(
        dim_df.withColumns(hash_col), ["_key_hash", key], how
    )
    return joined_df.select(
        *fact_df.columns, *(name for name in dim_df.columns if name != key)
    )


def join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, hot: int = 10_000
) -> DataFrame:
    """Left-join rows to their groups, broadcasting the skewed groups.

    ``groups_df`` has one row per ``key``, with its ``group_size``. Groups holding more than
    ``1 / hot`` of all rows (necessarily fewer than ``hot`` groups) are broadcast, so their rows
    are not shuffled. Both inputs are read twice and should be materialised.
    """
    total_rows = groups_df.agg(F.sum("group_size")).scalar()
    skewed_df = checkpoint(groups_df.filter(F.col("group_size") * hot > total_rows))
    remaining_df = df.join(F.broadcast(skewed_df.select(key)), key, "left_anti")
    return lookup(remaining_df, groups_df, key).unionByName(
        df.join(F.broadcast(skewed_df), key)
    )


def lookup_as_of(
    fact_df: DataFrame, changes_df: DataFrame, key: str, date_col: str, value: str
) -> DataFrame:
    """As-of join each fact to the value effective for its key and date, or null if there is none.

    Args:
        fact_df: Rows with the ``key`` and ``date_col`` columns.
        changes_df: At most one row per ``key`` and ``date_col``, with the ``value`` effective
            from that date.
        key: Name of the join key column on both sides.
        date_col: Name of the date column on both sides.
        value: Name of the column to add.

    Each key's changes are collected into one row of sorted arrays, bounded in size by the number
    of dates. Each fact joins to that row and finds its date by binary search. A range join would
    compare it with every change, and a window over the facts would put a hot key in a single task.
    """
    timeline = F.sort_array(F.collect_list(F.struct(date_col, value)))
    timelines_df = changes_df.groupBy(key).agg(
        timeline[date_col].alias("_days"), timeline[value].alias("_values")
    )

    def advance_search(index: Column, exponent: Column) -> Column:
        probe = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get("_days", probe) <= F.col(date_col), probe).otherwise(index)

    exponents = F.sequence(F.ceil(F.log2(F.size("_days"))).cast("int"), F.lit(0))
    effective_value = F.get(
        "_values", F.aggregate(exponents, F.lit(-1), advance_search)
    )
    return lookup(fact_df, timelines_df, key).select(
        *fact_df.columns, effective_value.alias(value)
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the fact table.

    Spark estimates size from compressed files and can mistake millions of rows for a small table.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join if it is small, else a shuffle join."""
    return (
        F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else force_shuffle_join(df)
    )


class KeyMembershipFilter:
    """Splits a table, without a shuffle, into rows that may match a set of keys and the rest.

    A small key set is broadcast as hashes. A larger one is packed into a Bloom filter of at most
    32 MB. Beyond about 24 million keys the false positive rate rises, but there are never false
    negatives, so an exact join only needs the rows that pass the filter.

    Args:
        keys_df: Only the key columns, with the same types as in the tables to filter. Should be
            materialised.
        row_count: The number of rows in ``keys_df``, if known.
    """

    def __init__(self, keys_df: DataFrame, row_count: int | None = None):
        row_count = keys_df.count() if row_count is None else row_count
        key_hash = F.xxhash64(*keys_df.columns)
        if row_count <= MOST_BROADCAST_ROWS:
            self._mesh = keys_df.select(key_hash.alias("_key_hash"))
            self._passes = key_hash == F.col("_key_hash")
            return

        def get_index(shift: int, size: int) -> Column:
            return F.pmod(F.shiftrightunsigned(key_hash, shift), F.lit(size)).cast(
                "int"
            )

        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, get_index(6 * n, 64))
            for n in range(_BLOOM_NUM_HASHES)
        )
        mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
        word_idx = get_index(24, _BLOOM_WORDS_PER_ROW)
        row_idx = get_index(
            32, min(-(-row_count // _BLOOM_KEYS_PER_ROW), MOST_BROADCAST_ROWS)
        )
        masks_df = keys_df.select(
            row_idx.alias("_row"), word_idx.alias("word"), mask.alias("mask")
        )
        words = (
            F.bit_or(F.when(F.col("word") == n, F.col("mask")))
            for n in range(_BLOOM_WORDS_PER_ROW)
        )
        self._mesh = materialise(
            masks_df.groupBy("_row").agg(F.array(*words).alias("_words"))
        )
        self._passes = (row_idx == F.col("_row")) & (
            F.get("_words", word_idx).bitwiseAND(mask) == mask
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys, possibly with false positives."""
        return df.join(F.broadcast(self._mesh), self._passes, "left_semi")

    def others(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return the complement of :meth:`passing`: rows that definitely match none of the keys.

        If ``condition`` is given, only rows that meet it are filtered; all other rows are kept.
        """
        join_condition = self._passes if condition is None else self._passes & condition
        return df.join(F.broadcast(self._mesh), join_condition, "left_anti")


def find_duplicate_keys(df: DataFrame, key: str) -> KeyMembershipFilter:
    """Return a membership filter for duplicate keys. Only the key column is shuffled."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("_copies"))
    return KeyMembershipFilter(
        materialise(counts_df.filter(F.col("_copies") > 1).select(key))
    )


def build_key_filter(
    batch_df: DataFrame, key: str, rough: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows whose key is in a batch, possibly with false positives.

    The filter first applies a few key ranges, one per key format (length and prefix). These are
    pushed down to the file scan for data skipping, which works best on files sorted by key.

    It then joins on the batch's key hashes only. For a small batch they are broadcast. Otherwise
    they are shuffled, along with only the rows that pass a :class:`KeyMembershipFilter`.
    With ``rough``, all rows that pass are kept, which saves that shuffle and a read of the batch.
    Use it when the caller compares the actual keys afterwards.
    """
    format_bucket = F.pmod(
        F.hash(F.length(key), F.left(key, F.lit(3))), F.lit(_KEY_RANGES)
    )
    keyed_df = batch_df.dropna(subset=key)
    key_ranges = (
        keyed_df.groupBy(format_bucket)
        .agg(F.min(key), F.max(key), F.count("*"))
        .collect()
    )
    range_predicates = (F.col(key).between(low, high) for _, low, high, _ in key_ranges)
    in_range = reduce(or_, range_predicates, F.lit(False))

    batch_size = sum(count for *_, count in key_ranges)
    key_filter = KeyMembershipFilter(keyed_df.select(key), batch_size)
    if rough or batch_size <= MOST_BROADCAST_ROWS:
        return lambda df: key_filter.passing(df.filter(in_range))
    hashes_df = force_shuffle_join(
        keyed_df.select(F.xxhash64(key).alias("_key_hash")).distinct()
    )
    same_hash = F.xxhash64(key) == F.col("_key_hash")
    return lambda df: key_filter.passing(df.filter(in_range)).join(
        hashes_df, same_hash, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)
