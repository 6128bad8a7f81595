"""Pack documents into training windows that each match the target source mixture.

Each source is a queue of tokens, and the queues are scheduled by deficit round-robin. Each round
adds a source's quantum (its share of one window) to its deficit. The source then emits as many
whole tokens as its deficit covers and carries over the remainder. Emitted tokens fill consecutive
windows, so only the final window needs padding.

A deficit is the accumulated credit minus the tokens emitted, so it can be computed from the round
number. Any task can therefore reconstruct the exact scheduler state at any round.

When there are too many sources to track in every task, the excess share one queue. Each keeps its
own deficit, and Spark sorts that queue's tokens by the time their source's deficit covers them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import offsets, expand_ranges
from tillhouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    split_by_bytes,
    group_by_key,
    from_blobs,
    map_batches,
    numbers,
    to_blobs,
)
from tillhouse.llm.documents import doc_id, row_key, text_bytes
from tillhouse.llm.source_queues import (
    SharedQueue,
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
from tillhouse.llm.tokens import text_encoder
from tillhouse.runtime import materialise

WINDOW_TOKENS = 4096

# Fixed-point scale: the number of credit units per token.
CREDIT_PER_TOKEN = 1 << 16

_TOKENS_PER_RANGE = 4_000_000
_SHARED_TOKENS_PER_RANGE = 200_000
_TURNS_PER_BATCH = 1 << 18


class DeficitRoundRobin:
    """Scheduler for queues of known size that computes any round without simulating earlier ones.

    When a queue is exhausted, a new phase begins in which the remaining queues split its quantum
    and keep their deficits. Zero-weight queues are served only after all others are empty.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self._needed = np.array([size * CREDIT_PER_TOKEN for size in sizes], np.int64)
        first_rounds, credits, quanta = [], [], []
        current_round = 0
        credit = np.zeros_like(self._needed)
        while (is_pending := credit < self._needed).any():
            shares = np.where(is_pending, weights, 0.0)
            shares = shares if shares.any() else is_pending
            quantum = np.ceil(shares / shares.sum() * window * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            first_rounds.append(current_round)
            credits.append(credit)
            quanta.append(quantum)
            is_active = quantum > 0
            rounds = int(
                (-((credit - self._needed)[is_active] // quantum[is_active])).min()
            )
            current_round = current_round + rounds
            credit = np.minimum(credit + rounds * quantum, self._needed)
        self._first_rounds = np.array(first_rounds)
        self._credits = np.array(credits)
        self._quanta = np.array(quanta)

    def state(self, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every queue's emitted token count and deficit at the start of each round."""
        phase = np.searchsorted(self._first_rounds, rounds, side="right") - 1
        accrued = (rounds - self._first_rounds[phase])[:, None] * self._quanta[phase]
        return np.divmod(
            np.minimum(self._credits[phase] + accrued, self._needed), CREDIT_PER_TOKEN
        )

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the queue emits the token at each zero-based offset."""
        required_credit = (token_offsets + 1) * CREDIT_PER_TOKEN
        phase = np.searchsorted(self._credits[:, queue], required_credit) - 1
        round_offset = (
            required_credit - 1 - self._credits[phase, queue]
        ) // self._quanta[phase, queue]
        return self._first_rounds[phase] + round_offset

    def turns(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the queue's start and end offsets, and its output offset, for each round."""
        chunks = []
        chunk_size = max(_TURNS_PER_BATCH // len(self._needed), 1)
        for start in range(0, len(rounds), chunk_size):
            before, _ = self.state(rounds[start : start + chunk_size])
            after, _ = self.state(rounds[start : start + chunk_size] + 1)
            output_offset = after[:, :queue].sum(axis=1) + before[:, queue:].sum(axis=1)
            chunks.append(np.stack([before[:, queue], after[:, queue], output_offset]))
        return np.concatenate(chunks, axis=1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    weights: Weights | None = None,
    window: int = WINDOW_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill windows with the target mixture.

    Every token belongs to exactly one piece. Null or empty text produces only ``end_id``. All rows
    are packed, including those with null or duplicate ids, and null is treated as a separate
    source. Extra columns are ignored, and empty input produces empty output. Any number of sources
    is supported, each with its own share. Unweighted sources beyond the ``OWN_QUEUES`` largest are
    scheduled one token at a time.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source``.
        tokenizer_path: Path to a ``tokenizers`` JSON file, required only on the driver.
        end_id: EOS token id appended to each document.
        weights: Relative share of each window's tokens per source, maintained until a source is
            exhausted. Omitted sources are packed last. Defaults to each source's share of all
            tokens, the only weights that can be maintained through the final window.
        window: Sequence length in tokens.
        seed: Random seed for the document order within each source.

    Returns:
        One row per piece: ``doc_id``, ``source``, ``start`` (in the document), ``length``,
        ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``, as
        little-endian unsigned 32-bit integers.
    """
    if window < 1:
        raise ValueError("window must be positive")
    validate_weights(weights or {})
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    text = F.make_valid_utf8(text_bytes().cast("string")).alias("text")
    tokenized = materialise(
        map_batches(
            docs.select(doc_id(), source_name(), row_key(), text),
            partial(_tokenize, definition=definition, end_id=end_id),
            "doc_id long, source string, tie_break long, size long, ids binary",
        )
    )
    sizes = compute_queue_sizes(tokenized, weights or {})
    target_weights = [
        (sizes if weights is None else weights).get(source, 0) for source in sizes
    ]
    schedule = DeficitRoundRobin(list(sizes.values()), target_weights, window)
    total_tokens = sum(sizes.values())
    queued = with_queue(tokenized, list(sizes))
    is_shared = F.col("queue") == len(sizes.keys() - {SharedQueue.QUEUE})
    spans = with_source_offsets(
        queued.filter(~is_shared), total_tokens // _TOKENS_PER_RANGE, seed
    ).withColumns({"start": F.lit(0).cast("long"), "doc_tokens": F.col("size")})
    if SharedQueue.QUEUE in sizes:
        spans = spans.unionByName(
            _interleave_sources(
                queued.filter(is_shared), sizes[SharedQueue.QUEUE], seed
            )
        )
    return map_batches(
        spans,
        partial(_split_into_pieces, schedule=schedule, window=window),
        "doc_id long, source string, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``length`` and unpadded ``ids``.

    ``offsets`` lists the start of each piece so attention can be masked at piece boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        token_ids.alias("ids"),
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Right-pad ``ids`` to the window size, unless the sequence length is a power of two.

    ``length`` excludes padding, and sequences are never truncated.
    """
    needs_padding = (F.col("length") < window) & (F.bit_count("length") != 1)
    pad_bytes = np.array(pad_id, "<u4").tobytes()
    padded = F.rpad("ids", window * len(pad_bytes), F.lit(pad_bytes))
    return sequences.withColumn(
        "ids", F.when(needs_padding, padded).otherwise(F.col("ids"))
    )


def _tokenize(batches: Batches, definition: str, end_id: int) -> Iterator[Columns]:
    """Encode documents as token ids, using the smallest unsigned dtype that fits the vocabulary."""
    for batch in split_by_bytes(batches, "text", BATCH_BYTES):
        encoder = text_encoder(definition)
        dtype = np.min_scalar_type(max(encoder.vocabulary_size - 1, end_id))
        ids, ends = encoder.encode(batch["text"])
        sizes = np.diff(ends, prepend=0).astype(np.int64) + 1
        ids_with_eos = to_blobs(
            np.insert(ids.astype(dtype), ends, end_id), offsets(sizes)
        )
        yield batch["doc_id"], batch["source"], batch["row_key"], sizes, ids_with_eos


def _interleave_sources(docs: DataFrame, num_tokens: int, seed: int) -> DataFrame:
    """Explode the shared queue into one row per token, with its queue offset in ``ahead``.

    Each source accrues credit in proportion to its token count. Initial deficits are staggered by
    a fraction of a token so that equally sized sources do not all become due at the same times.
    """
    num_ranges = num_tokens // _SHARED_TOKENS_PER_RANGE
    source_totals = materialise(
        docs.groupBy("source").agg(F.sum("size").alias("supply"))
    )
    docs_with_offsets = with_source_offsets(
        join_source_attributes(docs, source_totals), num_ranges, seed
    )
    tokens = map_batches(
        docs_with_offsets.withColumn(
            "deficit", hash_to_unit_interval("source", F.lit(seed))
        ),
        _schedule_tokens,
        "doc_id long, source string, tie_break long, queue int, doc_tokens long, due double, "
        "start long, size long, ids binary",
    )
    return with_prefix_sum(
        materialise(tokens), "queue", F.col("due"), ["source"], num_ranges
    ).drop("due")


def _schedule_tokens(batches: Batches) -> Iterator[Columns]:
    """Yield each token with its due time: the fraction of its source's total credit it requires."""
    for batch in split_by_bytes(batches, "ids"):
        doc_idx, token_idx = expand_ranges(0, numbers(batch["size"]))
        required_credit = (
            numbers(batch["ahead"])[doc_idx]
            + token_idx
            + 1
            - numbers(batch["deficit"])[doc_idx]
        )
        id_bytes = from_blobs(batch["ids"], np.uint8)
        yield (
            *batch.select(["doc_id", "source", "tie_break", "queue", "size"])
            .take(doc_idx)
            .columns,
            required_credit / numbers(batch["supply"])[doc_idx],
            token_idx,
            np.ones_like(token_idx),
            to_blobs(
                id_bytes.view(f"u{len(id_bytes) // len(doc_idx)}"),
                np.arange(len(doc_idx)),
            ),
        )


def _split_into_pieces(
    batches: Batches, schedule: DeficitRoundRobin, window: int
) -> Iterator[Columns]:
    """Split documents at their queue's turn boundaries, then at window boundaries."""
    for queue, queue_batches in group_by_key(split_by_bytes(batches, "ids"), "queue"):
        for batch in queue_batches:
            doc_offsets, sizes = numbers(batch["ahead"]), numbers(batch["size"])
            first_round, last_round = (
                schedule.round_of(queue, pos)
                for pos in (doc_offsets, doc_offsets + sizes - 1)
            )
            doc_idx, rounds = expand_ranges(first_round, last_round - first_round + 1)
            turn_start, turn_end, output_offset = schedule.turns(queue, rounds)
            shift = output_offset - turn_start
            start = np.maximum(turn_start, doc_offsets[doc_idx]) + shift
            end = np.minimum(turn_end, (doc_offsets + sizes)[doc_idx]) + shift

            num_windows = np.where(
                end > start, (end - 1) // window - start // window + 1, 0
            )
            span_idx, sequence_ids = expand_ranges(start // window, num_windows)
            start = np.maximum(start[span_idx], sequence_ids * window)
            lengths = np.minimum(end[span_idx], (sequence_ids + 1) * window) - start
            doc_idx = doc_idx[span_idx]
            id_bytes = from_blobs(batch["ids"], np.uint8)
            ids = id_bytes.view(f"u{len(id_bytes) // sizes.sum()}").astype("<u4")
            yield (
                batch["doc_id"].take(doc_idx),
                batch["source"].take(doc_idx),
                start
                - shift[span_idx]
                - doc_offsets[doc_idx]
                + numbers(batch["start"])[doc_idx],
                lengths,
                batch["doc_tokens"].take(doc_idx),
                sequence_ids,
                start % window,
                to_blobs(ids, offsets(lengths)),
            )
