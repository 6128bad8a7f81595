"""Substring deduplication: remove passages seen in an earlier document, using Rabin-Karp hashes.

Each window of consecutive words gets two 64-bit rolling hashes. One selects the shuffle bucket,
and the other is compared within that bucket. Bucket size stays constant as the corpus grows, so
the collision probability per window stays near one in 10^13.

Many windows are packed into each shuffled row. Each task deduplicates its windows map-side and
sends only those of the earliest document to the hash's bucket, so a passage shared by most
documents does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    interval_mask,
    offsets,
    expand_runs,
    expand_ranges,
    find_run_starts,
)
from tillhouse.llm.batches import (
    Batches,
    Columns,
    split_by_bytes,
    from_blobs,
    map_batches,
    map_groups,
    numbers,
    to_blobs,
)
from tillhouse.llm.documents import doc_id, row_key, text_bytes
from tillhouse.llm.words import Words, mix64
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialise, get_min_parallelism, releasing_shuffles

WINDOW_WORDS = 13
BUCKET_BYTES = 2 << 20

_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("start", "<i4"), ("doc_id", "<i8"), ("row_key", "<i8")]
)
# Odd bases for the two polynomial hashes, which are computed modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95
_BUCKETS_PER_TASK = 8
_MAX_TASKS = 200_000
_WINDOWS_AT_ONCE = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched
    against the original input. A null text has no words, and no words are removed from a text
    shorter than a window. Every row is returned; rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching. Other columns are ignored, and empty
    input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        window_words: Minimum length of a duplicate passage, in words.
        bucket_bytes: Bytes of text per bucket of windows. Only affects per-task memory.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by single
        spaces) and ``removed`` (maximal word intervals from ``start`` to ``end``, end exclusive).
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    # Every window stores its row key. If ids are unique, use zero instead, which compresses away.
    duplicate_ids = (
        docs.select(doc_id()).dropna().groupBy("doc_id").count().filter("count > 1")
    )
    row_key_col = F.lit(0).cast("long") if duplicate_ids.isEmpty() else row_key()
    texts = docs.select(doc_id(), row_key_col.alias("row_key"), text_bytes())
    join_key = F.struct("doc_id", "row_key").alias("key")
    repeated = _find_repeated_windows(
        texts.dropna(subset="doc_id"), window_words, bucket_bytes
    )
    with releasing_shuffles(docs.sparkSession):
        removals = materialise(
            _merge_intervals(repeated.select(join_key, "start", "end"))
        )
    texts_with_removals = lookup(texts.select(join_key, "text"), removals, "key")
    return map_batches(
        texts_with_removals.select("key.doc_id", "text", "removed"),
        _remove_intervals,
        "doc_id long, n_words long, n_removed long, text binary, "
        "removed array<struct<start: int, end: int>>",
    ).withColumn("text", F.col("text").cast("string"))


def compute_rolling_hashes(symbols: np.ndarray, length: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2^64, of each window of ``length`` symbols.

    Each hash is the difference of two prefix sums, rescaled by a power of the base.
    """
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(symbols * inverse_powers))
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length - 1 :]


def _find_repeated_windows(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return the word intervals covered by duplicate windows. Intervals may overlap."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // bucket_bytes,
        get_min_parallelism(texts.sparkSession) * _BUCKETS_PER_TASK,
    )
    num_tasks = min(buckets // _BUCKETS_PER_TASK, _MAX_TASKS)
    assign_buckets = partial(
        _bucket_windows, length=length, buckets=buckets, bytes_at_once=bucket_bytes
    )
    # Sort so that a retried task deduplicates the same windows map-side as the first attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "row_key")
    bucketed = map_batches(sorted_texts, assign_buckets, "bucket long, windows binary")
    schema = "doc_id long, row_key long, start int, end int"
    return map_groups(
        bucketed,
        ["bucket"],
        partial(_find_bucket_duplicates, length=length),
        schema,
        num_tasks,
    )


def _bucket_windows(
    batches: Batches, length: int, buckets: int, bytes_at_once: int
) -> Iterator[Columns]:
    """Pack windows by bucket. Duplicates detected map-side go to negative bucket ids."""
    for batch in split_by_bytes(batches, "text", bytes_at_once):
        words = Words(batch["text"].to_pylist())
        row_indices, starts = expand_ranges(0, np.maximum(words.counts - length + 1, 0))
        positions = offsets(words.counts)[row_indices] + starts
        symbols = words.hashes()
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["hash"] = compute_rolling_hashes(symbols, length, _HASH_BASE)[positions]
        windows["start"] = starts
        windows["doc_id"] = numbers(batch["doc_id"])[row_indices]
        windows["row_key"] = numbers(batch["row_key"])[row_indices]

        content_buckets = mix64(
            compute_rolling_hashes(symbols, length, _BUCKET_BASE)[positions]
        ) % np.uint64(buckets)
        doc_buckets = ~(mix64(windows["doc_id"].view(np.uint64)) % np.uint64(buckets))
        is_duplicate = _duplicate_mask(windows)
        windows["hash"][is_duplicate] = 0
        bucket_ids = np.where(is_duplicate, doc_buckets, content_buckets).view(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = find_run_starts(bucket_ids[order])
        yield bucket_ids[order[bucket_starts]], _pack_windows(
            windows.take(order), bucket_starts
        )


def _pack_windows(windows: np.ndarray, blob_starts: np.ndarray) -> pa.Array:
    """Serialise windows into blobs, starting a new blob at each index in ``blob_starts``."""
    records = windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    packed = np.empty(records.size, np.uint8)
    for byte_idx, positions in enumerate(_iter_byte_offsets(blob_starts, len(windows))):
        packed[positions] = records[:, byte_idx]
    return to_blobs(packed, blob_starts * _WINDOW_DTYPE.itemsize)


def _unpack_windows(blobs: pa.Array) -> np.ndarray:
    packed = from_blobs(blobs, np.uint8)
    records = np.empty_like(packed).reshape(-1, _WINDOW_DTYPE.itemsize)
    blob_starts = offsets(numbers(pc.binary_length(blobs))) // _WINDOW_DTYPE.itemsize
    for byte_idx, positions in enumerate(_iter_byte_offsets(blob_starts, len(records))):
        records[:, byte_idx] = packed[positions]
    return records.ravel().view(_WINDOW_DTYPE)


def _iter_byte_offsets(blob_starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the packed offsets of every window's first byte, then its second, and so on.

    Each blob groups bytes by their position in the record (byte stream split), so shuffle
    compression all but eliminates the high-order bytes.
    """
    positions = np.arange(size) + expand_runs(blob_starts, blob_starts, size) * (
        _WINDOW_DTYPE.itemsize - 1
    )
    blob_sizes = expand_runs(np.diff(blob_starts, append=size), blob_starts, size)
    for _ in range(_WINDOW_DTYPE.itemsize):
        yield positions
        positions = positions + blob_sizes


def _find_bucket_duplicates(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield a bucket's duplicate intervals, retaining only the earliest windows of each hash."""
    buffered = []
    num_buffered = 0
    buffer_limit = _WINDOWS_AT_ONCE
    for batch in batches:
        windows = _unpack_windows(batch["windows"])
        if batch["bucket"][0].as_py() < 0:
            yield _windows_to_intervals(windows, length)
            continue
        buffered.append(windows)
        num_buffered += len(windows)
        if num_buffered > buffer_limit:
            windows = np.concatenate(buffered)
            is_duplicate = _duplicate_mask(windows)
            yield _windows_to_intervals(windows[is_duplicate], length)
            buffered = [windows[~is_duplicate]]
            num_buffered = len(buffered[0])
            buffer_limit = max(buffer_limit, 2 * num_buffered)
    if buffered:
        windows = np.concatenate(buffered)
        yield _windows_to_intervals(windows[_duplicate_mask(windows)], length)


def _duplicate_mask(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(windows["hash"])
    run_starts = find_run_starts(windows["hash"][order])
    doc_ids = windows["doc_id"][order]
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = doc_ids > expand_runs(
        np.minimum.reduceat(doc_ids, run_starts), run_starts, len(doc_ids)
    )
    return is_duplicate


def _windows_to_intervals(windows: np.ndarray, length: int) -> Columns:
    """Collapse each run of consecutive windows in a document into one interval."""
    doc_ids = windows["doc_id"]
    row_keys = windows["row_key"]
    starts = windows["start"]
    run_starts = find_run_starts(doc_ids, row_keys, starts - np.arange(len(starts)))
    ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) + length - 1
    return (
        doc_ids[run_starts],
        row_keys[run_starts],
        starts[run_starts],
        ends.astype(np.int32),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals into a sorted array."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("interval", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_intervals(batches: Batches) -> Iterator[Columns]:
    def remove_words(text: bytes, removed: pa.ListScalar) -> tuple[int, int, bytes]:
        words = remaining_words = text.split()
        if len(removed):
            starts, ends = map(numbers, removed.values.flatten())
            remaining_words = list(
                compress(words, (~interval_mask(starts, ends, len(words))).tolist())
            )
        return len(words), len(words) - len(remaining_words), b" ".join(remaining_words)

    for batch in split_by_bytes(batches, "text"):
        removed = batch["removed"].fill_null([])
        yield batch["doc_id"], *zip(
            *map(remove_words, batch["text"].to_pylist(), removed)
        ), removed
