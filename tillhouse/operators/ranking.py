"""Ranking and running aggregates that never move a whole table or skewed group into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.runtime import checkpoint

# monotonically_increasing_id stores the row index within its partition in the low 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``sort_position``.

    Spark applies the limit within each input partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("sort_position", position).filter(
        F.col("sort_position") <= limit
    )


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort a table of any size and number its rows from 1 in ``sort_position``."""
    sorted_df = _sort_into_partitions(df, order_by)
    offsets_df = _aggregate_preceding_partitions(
        sorted_df, {"_offset": running_sum(F.lit(1))}
    )
    position = F.coalesce("_offset", F.lit(0)) + F.col("_row") + 1
    return sorted_df.join(offsets_df, "_slice").select(
        *df.columns, position.alias("sort_position")
    )


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[Column], **aggs: RunningAggregate
) -> DataFrame:
    """Add aggregates over all preceding rows, excluding the current row."""
    sorted_df = _sort_into_partitions(df, order_by)
    window = _preceding_frame(Window.partitionBy("_slice").orderBy("_row"))
    agg_cols = [
        spec.combine(F.col(name), spec.aggregate(spec.value).over(window)).alias(name)
        for name, spec in aggs.items()
    ]
    return sorted_df.join(
        _aggregate_preceding_partitions(sorted_df, aggs), "_slice"
    ).select(*df.columns, *agg_cols)


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort into range partitions and checkpoint, as sampled bounds can change on recomputation."""
    row_idx = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    position_cols = {"_slice": F.spark_partition_id(), "_row": row_idx}
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _aggregate_preceding_partitions(
    sorted_df: DataFrame, aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over all preceding partitions, for each partition.

    The result has one row per partition, so it is safe to broadcast.
    """
    partials_df = sorted_df.groupBy("_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggs.items())
    )
    window = _preceding_frame(Window.orderBy("_slice"))
    preceding_aggs = {
        name: spec.aggregate(F.col(name)).over(window) for name, spec in aggs.items()
    }
    return F.broadcast(partials_df.withColumns(preceding_aggs))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
