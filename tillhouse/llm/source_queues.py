"""Build a shuffled document queue per source without moving a whole source to one partition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import force_shuffle_join
from tillhouse.runtime import create_local_dataframe, get_min_parallelism


class SharedQueue(Enum):
    """Sentinel for the queue shared by all sources without a dedicated queue."""

    QUEUE = auto()


Source = str | None
Queue = Source | SharedQueue
Weights = Mapping[Source, float]

OWN_QUEUES = 2_000

_MIN_RANGES_PER_TASK = 16


def source_name() -> Column:
    """Return the ``source`` column cast to string. Null is treated as a valid source."""
    return F.col("source").cast("string").alias("source")


def compute_queue_sizes(df: DataFrame, weights: Weights) -> dict[Queue, int]:
    """Return the total ``size`` of each queue, ordered by :func:`sort_sources`.

    Every source with a positive weight gets a dedicated queue, as do the largest remaining sources,
    up to ``OWN_QUEUES`` in total. The rest share one extra queue, which comes last. This bounds the
    size of the schedule even when every web host is a separate source. The caller is responsible
    for dividing the shared queue's slots among its sources.
    """
    weighted_sources = {source for source, weight in weights.items() if weight > 0}
    is_listed = F.col("source").isin(sorted(weighted_sources - {None}))
    is_weighted = F.nvl2("source", is_listed, F.lit(None in weighted_sources))
    max_queues = max(OWN_QUEUES, len(weighted_sources))
    totals = df.groupBy("source").agg(F.sum("size").alias("size"))
    top_sources = (
        totals.orderBy(is_weighted.desc(), F.desc("size"), "source")
        .limit(max_queues + 1)
        .collect()
    )
    dedicated_sizes = dict(top_sources[:max_queues])
    sizes: dict[Queue, int] = {
        source: dedicated_sizes[source] for source in sort_sources(dedicated_sizes)
    }
    if len(top_sources) > max_queues:
        sizes[SharedQueue.QUEUE] = df.agg(F.sum("size")).first()[0] - sum(
            dedicated_sizes.values()
        )
    return sizes


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by name, nulls first."""
    return sorted(sources, key=lambda source: (source is not None, source))


def validate_weights(weights: Weights) -> None:
    """Raise ``ValueError`` unless all weights are finite and non-negative."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")


def with_queue(df: DataFrame, queues: Sequence[Queue]) -> DataFrame:
    """Add a ``queue`` column that maps each row's ``source`` to an index into ``queues``."""
    sources = [queue for queue in queues if queue is not SharedQueue.QUEUE]
    queue_lookup = F.broadcast(
        create_local_dataframe(
            df.sparkSession, enumerate(sources), "queue int, name string"
        )
    )
    return df.join(
        queue_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
    ).select(*df.columns, F.coalesce("queue", F.lit(len(sources))).alias("queue"))


def join_source_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the columns of ``attributes``, which has one row per ``source``, by a null-safe join."""
    renamed = attributes.withColumnRenamed("source", "name")
    return df.join(renamed, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def with_source_offsets(df: DataFrame, num_ranges: int, seed: int) -> DataFrame:
    """Add ``ahead``, the total size of the preceding rows in the same source.

    Rows are ordered by a seeded hash of their ids. Requires the columns ``source``, ``size``,
    ``doc_id`` and ``tie_break``.
    """
    sort_key = hash_to_unit_interval(F.coalesce("doc_id", "tie_break"), F.lit(seed))
    return with_prefix_sum(df, "source", sort_key, ["doc_id", "tie_break"], num_ranges)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a value uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 32) / (1 << 32)


def with_prefix_sum(
    df: DataFrame, key: str, draw: Column, tie_breakers: Sequence[str], num_ranges: int
) -> DataFrame:
    """Add ``ahead``, the exclusive prefix sum of ``size`` over rows with the same key.

    Rows are ordered by ``draw``, a value from 0 to 1, and then by ``tie_breakers``. They are
    bucketed by ``draw`` into at least ``num_ranges`` ranges. Each range adds its local prefix sum
    to the total of all earlier ranges, so the result does not depend on the number of ranges.
    """
    num_ranges = max(
        num_ranges, _MIN_RANGES_PER_TASK * get_min_parallelism(df.sparkSession)
    )
    # Wrap the key in a struct to make the join null-safe.
    bucketed = df.withColumns(
        {"line": F.struct(key), "draw": draw, "stretch": F.floor(draw * num_ranges)}
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_keys = ["line", "stretch"]
    totals = bucketed.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    range_offsets = totals.select(
        *range_keys, sum_preceding(["line"], ["stretch"]).alias("carried")
    )
    prefix_sum = F.col("carried") + sum_preceding(range_keys, ["draw", *tie_breakers])
    return bucketed.join(force_shuffle_join(range_offsets), range_keys).select(
        *df.columns, prefix_sum.alias("ahead")
    )
