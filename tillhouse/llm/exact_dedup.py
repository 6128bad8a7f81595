"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Runs are then merged along a binomial tree of radix
``fan_in``: round ``k`` merges runs whose ids differ only in the ``k``-th digit, reducing duplicate
texts to their minimum id and a count. As the number of runs shrinks, each is split into
proportionally more digest ranges, so every round has the same number of tasks and even the final
merge is distributed. A text with a billion duplicates takes only one entry per run.

Rows are never dropped based on the digest alone. Each merge also compares the length and a second,
independent hash, and a final check compares the texts in each group byte for byte.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.batches import (
    Batches,
    Columns,
    split_by_bytes,
    group_by_key,
    from_blobs,
    map_batches,
    map_groups,
    numbers,
    to_blobs,
)
from tillhouse.llm.documents import doc_id, filter_by_row_keys, row_key, text_bytes
from tillhouse.operators.joins import join_groups, build_key_filter
from tillhouse.runtime import materialise

FAN_IN = 4

# A signature is a text's SHA-256 digest, followed by its length and XXH3 hash for verification.
_DIGEST_BYTES = 32
_SIGNATURE = np.dtype("S48")
_ENTRY = np.dtype(
    [("signature", _SIGNATURE), ("id", "<i8"), ("has_id", "?"), ("size", "<i8")]
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUN_SCHEMA = "receiver long, run long, entries binary"


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same signature."""


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose texts match after collapsing ASCII whitespace to single spaces.

    Null text is treated as empty, and text is not trimmed. Every input row is returned and counted,
    including duplicate rows, and all rows with a group's minimum id are flagged as ``kept``. Null
    ids sort last. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Raises:
        DigestCollisionError: If the final check finds different texts in the same group.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select(doc_id(), row_key(), text_bytes())
    signatures = materialise(
        map_batches(
            texts, _hash_documents, "doc_id long, row_key long, signature binary"
        )
    )
    groups = materialise(_tree_merge_signatures(signatures, fan_in))
    keep_id = F.coalesce("keep_id", "doc_id")
    result = join_groups(signatures, groups, "signature").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex(F.substring("signature", 1, _DIGEST_BYTES))).alias("text_sha256"),
        "row_key",
    )
    result = materialise(result)
    select_duplicates = build_key_filter(
        result.filter(F.col("group_size") > 1), "row_key"
    )
    _check_digest_collisions(
        map_batches(
            select_duplicates(texts),
            _hash_distinct_texts,
            "signature binary, text binary",
        )
    )
    return result


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, preserving all columns."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, fan_in).filter("kept"), once=True
    )


def _normalise_whitespace(text: bytes) -> bytes:
    text = text.translate(_WHITESPACE_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _compute_signature(text: bytes) -> bytes:
    check_bytes = struct.pack(">QQ", len(text), xxhash.xxh3_64_intdigest(text))
    return hashlib.sha256(text).digest() + check_bytes


def _hash_documents(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        signatures = [
            _compute_signature(_normalise_whitespace(text))
            for text in batch["text"].to_pylist()
        ]
        yield batch["doc_id"], batch["row_key"], signatures


def _tree_merge_signatures(signatures: DataFrame, fan_in: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``signature``."""
    leaves = signatures.select(
        F.spark_partition_id().alias("run"), "signature", "doc_id"
    )
    num_partitions = leaves.rdd.getNumPartitions()
    ranges = fan_in
    runs = map_batches(leaves, partial(_build_initial_runs, fan_in=fan_in), _RUN_SCHEMA)
    while ranges < num_partitions:
        ranges *= fan_in
        merge_round = partial(_merge_round, fan_in=fan_in, ranges=ranges)
        runs = map_groups(runs, ["receiver"], merge_round, _RUN_SCHEMA, num_partitions)
    schema = "signature binary, keep_id long, group_size long"
    return map_groups(runs, ["receiver"], _merge_final_round, schema, num_partitions)


def _build_initial_runs(batches: Batches, fan_in: int) -> Iterator[Columns]:
    for run_id, run_batches in group_by_key(batches, "run"):
        yield _partition_run(
            _merge_runs(_merge_runs([_to_entries(batch)]) for batch in run_batches),
            run_id // fan_in,
            fan_in,
        )


def _merge_round(received: Batches, fan_in: int, ranges: int) -> Iterator[Columns]:
    batches = list(received)
    merged = _merge_runs(from_blobs(batch["entries"], _ENTRY) for batch in batches)
    yield _partition_run(merged, batches[0]["run"][0].as_py() // fan_in, ranges)


def _merge_final_round(received: Batches) -> Iterator[Columns]:
    merged = _merge_runs(from_blobs(batch["entries"], _ENTRY) for batch in received)
    groups = merged[merged["size"] > 1]
    signatures = to_blobs(groups["signature"].copy(), np.arange(len(groups)))
    yield signatures, pa.array(groups["id"].copy(), mask=~groups["has_id"]), groups[
        "size"
    ].copy()


def _to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(batch.num_rows, _ENTRY)
    entries["signature"] = from_blobs(batch["signature"], _SIGNATURE)
    entries["id"] = numbers(batch["doc_id"].fill_null(_NULL_ID_SENTINEL))
    entries["has_id"] = numbers(batch["doc_id"].is_valid())
    return entries


def _merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs into one, aggregating entries with the same digest, length and check hash."""
    entries = np.concatenate(list(runs))
    # The stable sort is a natural merge sort, so it detects presorted runs and only merges them.
    entries = entries[np.argsort(entries["signature"], kind="stable")]
    starts = find_run_starts(entries["signature"])
    merged = entries[starts]
    for field, reducer in (
        ("id", np.minimum),
        ("has_id", np.logical_or),
        ("size", np.add),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _partition_run(entries: np.ndarray, parent_id: int, ranges: int) -> Columns:
    """Partition a run by its parent's digest ranges, keying each slice by its merge task."""
    digest_prefixes = entries["signature"].astype("S4").view(">u4").astype(np.int64)
    range_ids = digest_prefixes * ranges >> 32
    starts = find_run_starts(range_ids)
    receiver_ids = parent_id * ranges + range_ids[starts]
    return receiver_ids, np.full(len(starts), parent_id), to_blobs(entries, starts)


def _hash_distinct_texts(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "text"):
        distinct_texts = list(
            {_normalise_whitespace(text) for text in batch["text"].to_pylist()}
        )
        yield [_compute_signature(text) for text in distinct_texts], distinct_texts


def _check_digest_collisions(hashed_texts: DataFrame) -> None:
    if (
        not hashed_texts.distinct()
        .groupBy("signature")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise DigestCollisionError(
            "different texts share a SHA-256 digest, a length and a check hash"
        )
