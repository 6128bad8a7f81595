"""Exact quantiles from counts per distinct value.

Prices, quantities and delays have low cardinality. Pre-aggregating them spreads a skewed group
across the cluster and leaves one row per distinct value to sort, instead of one per sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``frequency``, ``at_or_below`` and ``group_size`` for each group and value."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    return with_cumulative_counts(counts_df, keys, value_col)


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``at_or_below`` and ``group_size`` to a DataFrame with a ``frequency`` column."""
    window = Window.partitionBy(*keys)
    return counts_df.withColumns(
        {
            "at_or_below": F.sum("frequency").over(window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a distribution.

    This is the smallest value with at least ``percent`` percent of the rows at or below it.
    """
    meets_threshold = F.col("at_or_below") * 100 >= F.col("group_size") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))


def group_median(keys: Sequence[str], value_col: str) -> Column:
    """Return a window expression for the median of each group in a distribution.

    The two middle values are averaged if the group size is even.
    """
    window = Window.partitionBy(*keys)
    lower = percentile(value_col, 50).over(window)
    upper = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_size"), F.col(value_col))
    ).over(window)
    return (lower.cast("double") + upper) / 2
