"""Gap filling for time series that are already aggregated by day, week or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add a row with value 0 for every missing period of each series.

    Args:
        df: One row per ``keys`` and ``period_col``, so the date range bounds each series' size.
        keys: The columns that identify a series.
        period_col: A date column, or an integer week or month index.
        value_col: The measure to fill.
        start: The first period of every series; defaults to each series' own first period.
        end: The last period of every series; defaults to each series' own last period.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    range_start = F.nvl2(
        F.lag(period_col).over(window), period, period if start is None else start
    )
    range_end = F.coalesce(
        F.lead(period_col).over(window) - 1, period if end is None else end
    )
    ranges_df = df.withColumns({"_start": range_start, "_end": range_end})
    periods_df = ranges_df.withColumn("_step", F.explode(F.sequence("_start", "_end")))
    filled_value = F.when(F.col("_step") == period, F.col(value_col)).otherwise(0)
    return periods_df.select(
        *keys, F.col("_step").alias(period_col), filled_value.alias(value_col)
    )
