"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Block ``k`` (zero-based) of a source with weight ``w`` is released at slot ``floor(k / w)`` and is
due before slot ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline. No deadline is missed, so after any number of slots ``t`` every source is less than one
block away from ``w * t`` (Baruah et al., "Proportionate Progress", 1996).

With weights expressed as integer shares of a cycle, the schedule is periodic. Only one cycle is
computed, and each block's slot is derived from its index.

Sources of equal size have equal default weights, so ``m`` of them are scheduled as one queue of
weight ``m * w``, where turn ``k * m + j`` maps to block ``k`` of source ``j``. That turn falls
between the block's own release time and deadline. This bounds the number of queues, because ``n``
blocks yield fewer than ``sqrt(2 * n)`` distinct source sizes.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import islice
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Batches, Columns, map_batches
from tillhouse.llm.documents import doc_id
from tillhouse.llm.source_queues import (
    Weights,
    validate_weights,
    hash_to_unit_interval,
    with_source_offsets,
    compute_queue_sizes,
    source_name,
    with_prefix_sum,
    with_queue,
    join_source_attributes,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.runtime import create_local_dataframe, materialise

Key = TypeVar("Key")

BLOCK_DOCUMENTS = 4
# Applies only to explicit weights. Default weights are integer block counts and are not quantised.
LONGEST_CYCLE = 100_000

_DOCUMENTS_PER_RANGE = 20_000
_SLOT_BATCH_SIZE = 100_000

# Per queue: (slots per cycle, number of sources, turn that ends the mixture).
_QueuePlan = tuple[int, int, int | None]


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle each source, split it into blocks, and assign each block a slot in the mixture.

    The mixture ends at the first slot whose source is exhausted; documents are never repeated.
    Later blocks still get slots, but are not ``in_mixture``. A source's last block may be partial.

    Every row is returned and counts as one document, regardless of its text or a null or duplicate
    id. Null is treated as a separate source. Sources without a positive weight get no blocks or
    slots, and weights for missing sources are ignored. Extra columns are ignored, and empty input
    produces empty output.

    Any number of sources is supported. Each has its own blocks, release times and deadlines.

    Args:
        docs: DataFrame with ``doc_id`` and ``source``.
        weights: Relative share of blocks per source; see :func:`quantise_weights` for precision.
            Defaults to :func:`compute_tempered_weights`, whose weights are matched exactly.
        block_documents: Number of documents per block.
        seed: Random seed for the document order within each source.

    Returns:
        ``doc_id``, ``source``, ``target_weight``, ``block``, ``release``, ``deadline``, ``slot``,
        ``place`` (position within the block) and ``in_mixture``.
    """
    df = docs.select(doc_id(), source_name(), F.lit(0).cast("long").alias("tie_break"))
    return _assign_slots(df, weights, block_documents, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows in the :func:`schedule_sources` mixture, in slot order with all columns.

    Ties between rows with duplicate or null ids are broken by a hash of ``text``.
    """
    tie_break = F.xxhash64("text").alias("tie_break")
    df = docs.select(doc_id(), source_name(), tie_break, F.struct("*").alias("row"))
    mixture = _assign_slots(df, weights, block_documents, seed).filter("in_mixture")
    return mixture.orderBy("slot", "place").select("row.*")


def compute_tempered_weights(
    sizes: Mapping[Key, int],
    exponent: float = 0.5,
    least_kept: float = 0.7,
    members: Mapping[Key, int] | None = None,
) -> dict[Key, int]:
    """Compute weights proportional to ``size ** exponent`` so large sources do not dominate.

    Weights are scaled to per-source sample sizes that fully consume the smallest source. If that
    would retain less than the fraction ``least_kept`` of the corpus, the weights are scaled up,
    capped at each source's size. A key may represent several sources with the same size and
    weight; ``members`` gives the source count per key.
    """

    def compute_sample_sizes(scale: int) -> dict[Key, int]:
        return {
            source: min(size, round(scale * (size / scale) ** exponent))
            for source, size in sizes.items()
        }

    def sum_sizes(counts: Mapping[Key, int]) -> int:
        return sum(
            count * (members[key] if members else 1) for key, count in counts.items()
        )

    scales = range(min(sizes.values(), default=1), max(sizes.values(), default=1))
    idx = bisect_left(
        scales,
        least_kept * sum_sizes(sizes),
        key=lambda s: sum_sizes(compute_sample_sizes(s)),
    )
    return compute_sample_sizes(scales.start + idx)


def quantise_weights(weights: Sequence[float]) -> list[int]:
    """Convert weights to slots per cycle, rounding down if exact shares exceed ``LONGEST_CYCLE``.

    Every positive weight gets at least one slot. A source rounded up to one slot is scheduled
    earlier than its weight implies, and exhausting it does not end the mixture.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    ratios = [weight / total for weight in exact_weights]
    cycle_length = min(
        math.lcm(*(ratio.denominator for ratio in ratios)), LONGEST_CYCLE
    )
    return [
        max(math.floor(ratio * cycle_length), 1) if ratio else 0 for ratio in ratios
    ]


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one cycle, breaking ties by lowest index."""
    slots: list[list[int]] = [[] for _ in shares]
    for source, _, slot in _iter_cycle_slots(shares):
        slots[source].append(slot)
    return slots


def _iter_cycle_slots(shares: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(queue, turn, slot)`` for each slot in one cycle."""
    cycle_length = sum(shares)
    turns = [0] * len(shares)
    pending = [(0, queue) for queue, share in enumerate(shares) if share]
    released: list[tuple[int, int]] = []
    for slot in range(cycle_length):
        while pending and pending[0][0] <= slot:
            _, queue = heapq.heappop(pending)
            heapq.heappush(
                released,
                (-(-(turns[queue] + 1) * cycle_length // shares[queue]), queue),
            )
        _, queue = heapq.heappop(released)
        yield queue, turns[queue], slot
        turns[queue] += 1
        heapq.heappush(pending, (turns[queue] * cycle_length // shares[queue], queue))


def _generate_cycle_batches(_: Batches, shares: Sequence[int]) -> Iterator[Columns]:
    """Stream the schedule in batches so memory scales with queue count, not cycle length."""
    slot_iter = _iter_cycle_slots(shares)
    while slots := list(islice(slot_iter, _SLOT_BATCH_SIZE)):
        yield list(map(list, zip(*slots)))


def _assign_slots(
    df: DataFrame, weights: Weights | None, block_size: int, seed: int
) -> DataFrame:
    if block_size < 1:
        raise ValueError("block_documents must be positive")
    validate_weights(weights or {})
    spark = df.sparkSession
    num_blocks = _integer_divide(F.count("*") + block_size - 1, block_size)
    sources = materialise(df.groupBy("source").agg(num_blocks.alias("size")))
    if weights is None:
        assignments, plans = _assign_queues_by_size(sources)
    else:
        assignments, plans = _assign_queues_by_name(sources, weights)
    shares = [share for share, *_ in plans]
    cycle_length = sum(shares)
    active_plans = [(queue, *plan) for queue, plan in enumerate(plans) if shares[queue]]
    queues = F.broadcast(
        create_local_dataframe(
            spark, active_plans, "queue int, share long, members long, end long"
        )
    )
    generate = partial(_generate_cycle_batches, shares=shares)
    schedule = materialise(
        map_batches(
            spark.range(0, 1, 1, 1),
            generate,
            "queue int, turn long, slot_in_cycle long",
        )
    )
    share, members = F.col("share"), F.col("members")

    def turn_to_slot(turn: Column) -> Column:
        return _integer_divide(turn, share) * cycle_length + F.col("slot_in_cycle")

    end_turns = schedule.join(queues, "queue").filter(
        F.col("turn") == F.col("end") % share
    )
    end_slot = end_turns.agg(F.min(turn_to_slot(F.col("end")))).first()[0] or 0

    num_ranges = (
        (sources.agg(F.sum("size")).first()[0] or 0)
        * block_size
        // _DOCUMENTS_PER_RANGE
    )
    queued = with_source_offsets(
        join_source_attributes(df, assignments).withColumn("size", F.lit(1)),
        num_ranges,
        seed,
    )
    offset = F.when(share.isNotNull(), F.col("ahead"))
    block = _integer_divide(offset, block_size)
    source_share = _integer_divide(share, members)
    turn = block * members + F.col("member")
    return (
        queued.join(queues, "queue", "left")
        .withColumn("turn", turn % share)
        .join(broadcast_if_small(schedule), ["queue", "turn"], "left")
        .select(
            *df.drop("tie_break").columns,
            F.coalesce(source_share / max(cycle_length, 1), F.lit(0.0)).alias(
                "target_weight"
            ),
            block.alias("block"),
            _integer_divide(_widen_count(block) * cycle_length, source_share).alias(
                "release"
            ),
            _integer_divide(
                _widen_count(block + 1) * cycle_length + source_share - 1, source_share
            ).alias("deadline"),
            turn_to_slot(turn).alias("slot"),
            (offset % block_size).alias("place"),
            F.coalesce(turn_to_slot(turn) < end_slot, F.lit(False)).alias("in_mixture"),
        )
    )


def _assign_queues_by_size(sources: DataFrame) -> tuple[DataFrame, list[_QueuePlan]]:
    """Assign each source a ``queue`` and a ``member`` index within it, using default weights."""
    size_groups = sources.groupBy("size").agg(
        F.count("*"), F.min(F.struct("source")).alias("first")
    )
    members = {size: count for size, count, _ in size_groups.orderBy("first").collect()}
    weights = compute_tempered_weights(
        {size: size for size in members}, members=members
    )
    weight_gcd = math.gcd(*weights.values())
    plans = [
        (weights[size] // weight_gcd * n, n, size * n) for size, n in members.items()
    ]
    queues = create_local_dataframe(
        sources.sparkSession, enumerate(members), "queue int, size long"
    )
    queued = sources.join(F.broadcast(queues), "size").withColumn("size", F.lit(1))
    num_ranges = sum(members.values()) // _DOCUMENTS_PER_RANGE
    assignments = with_prefix_sum(
        queued, "queue", hash_to_unit_interval("source"), ["source"], num_ranges
    )
    return (
        materialise(
            assignments.select("source", "queue", F.col("ahead").alias("member"))
        ),
        plans,
    )


def _assign_queues_by_name(
    sources: DataFrame, weights: Weights
) -> tuple[DataFrame, list[_QueuePlan]]:
    """Assign queues using explicit weights. Sources weighted below one slot never end the mixture."""
    sizes = compute_queue_sizes(sources, weights)
    target_weights = [weights.get(source, 0) for source in sizes]
    total_weight = sum(target_weights)
    plans = [
        (share, 1, size if weight * LONGEST_CYCLE >= total_weight else None)
        for share, size, weight in zip(
            quantise_weights(target_weights), sizes.values(), target_weights
        )
    ]
    return (
        with_queue(sources.select("source", F.lit(0).alias("member")), list(sizes)),
        plans,
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so multiplying it by another count cannot overflow."""
    return count.cast("decimal(19, 0)")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
