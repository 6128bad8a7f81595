"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Spark range-partitions the distinct fingerprints by Gray rank into segments of bounded size. Each
task builds the lower levels of the index for its segment. The bits common to a whole segment form
the level above, which determines which other fingerprints must probe that segment.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` bit blocks. The
index is built once per block, with that block rotated to the front, and finds the pairs that match
on it. A fingerprint therefore probes another segment only if that segment shares its prefix, and
large clusters of near-duplicates are split across segments like any other data. Tasks emit
spanning trees rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Batches,
    Columns,
    split_by_bytes,
    group_by_key,
    map_batches,
    map_groups,
    numbers,
)
from tillhouse.llm.documents import doc_id, filter_by_row_keys, row_key, text_bytes
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_groups
from tillhouse.runtime import materialise, get_min_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_SIZE = 500_000

_SHINGLE_SEED = 42
_VOTES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Every row
    is returned, including duplicates; sharing an id does not link rows. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output. ``segment_size`` bounds per-task memory and does not
    affect the result.

    Returns:
        ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the smallest id in the component)
        and ``row_key``.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_bytes(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch["doc_id"], np.array(fingerprints, np.uint64).view(
                np.int64
            ), batch["row_key"]

    texts = docs.select(doc_id(), row_key(), text_bytes())
    schema = "doc_id long, fingerprint long, row_key long"
    fingerprinted = materialise(map_batches(texts, compute_fingerprints, schema))
    distinct_fingerprints = materialise(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
        )
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, segment_size)
    return join_groups(
        fingerprinted,
        _assign_component_ids(distinct_fingerprints, edges),
        "fingerprint",
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. See :func:`find_near_duplicates` for other
    edge cases.
    """
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    representatives = clusters.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return filter_by_row_keys(docs, representatives, once=True)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes(), "little")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_size: int
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    blocks = max_distance + 1
    num_partitions = max(
        get_min_parallelism(fingerprints.sparkSession),
        fingerprints.count() * blocks // segment_size,
    )
    ranked = map_batches(
        fingerprints.select("fingerprint"),
        partial(_rotate_fingerprints, blocks=blocks),
        "block int, rank long, code long, fingerprint long",
    )
    segment = F.spark_partition_id().cast("long") * blocks + F.col("block")
    # Range boundaries are sampled, so materialise the partitioning before anything depends on it.
    members = materialise(
        ranked.repartitionByRange(num_partitions, "block", "rank")
        .sortWithinPartitions("block", "rank")
        .withColumn("segment", segment)
    )
    # One 40-byte row per segment, regardless of how many fingerprints it contains.
    upper_nodes = members.groupBy("segment").agg(
        F.min("block").alias("block"),
        F.min_by("code", "rank").alias("first"),
        F.bit_and("code").alias("ones"),
        F.bit_and(F.bitwise_not("code")).alias("zeros"),
    )
    route = partial(
        _route_to_segments,
        nodes=upper_nodes.toArrow().sort_by("segment"),
        distance=max_distance,
    )
    routed = map_batches(
        members, route, "segment long, guest boolean, code long, fingerprint long"
    )
    search = partial(_search_segment, distance=max_distance)
    return map_groups(
        routed, ["segment", "guest"], search, "one long, other long", num_partitions
    )


def _rotate_fingerprints(batches: Batches, blocks: int) -> Iterator[Columns]:
    for batch in batches:
        bits = _bits(batch["fingerprint"])
        for block in range(blocks):
            shift = block * (64 // blocks)
            codes = (bits << shift) | (bits >> (-shift % 64))
            # Spark longs are signed, so flip the sign bit to preserve the unsigned sort order.
            ranks = gray_rank(codes) ^ np.uint64(1 << 63)
            yield (
                np.full(len(bits), block, np.int32),
                ranks.view(np.int64),
                codes.view(np.int64),
                batch["fingerprint"],
            )


def _route_to_segments(
    batches: Batches, nodes: pa.Table, distance: int
) -> Iterator[Columns]:
    """Route each fingerprint to its own segment, and as a probe to later segments that may match.

    The ``guest`` column marks the probe rows.
    """
    segments = numbers(nodes["segment"])
    blocks = numbers(nodes["block"])
    first_codes, common_ones, common_zeros = (
        _bits(nodes[name]) for name in ("first", "ones", "zeros")
    )
    prefix_mask = np.uint64(_leading_block_mask(distance))

    def tag_rows(rows: pa.RecordBatch, segment: int, is_probe: bool) -> Columns:
        num_rows = rows.num_rows
        return (
            np.full(num_rows, segment),
            np.full(num_rows, is_probe),
            rows["code"],
            rows["fingerprint"],
        )

    for segment, slices in group_by_key(batches, "segment"):
        source_node = np.searchsorted(segments, segment)
        for rows in slices:
            yield tag_rows(rows, segment, is_probe=False)
            codes = _bits(rows["code"])
            for node in range(source_node + 1, len(segments)):
                shares_prefix = (codes ^ first_codes[node]) & prefix_mask == 0
                if blocks[node] != blocks[source_node] or not shares_prefix.any():
                    break
                min_distances = np.bitwise_count(
                    (codes & common_zeros[node]) | (~codes & common_ones[node])
                )
                probes = rows.filter(shares_prefix & (min_distances <= distance))
                yield tag_rows(probes, segments[node], is_probe=True)


def _search_segment(batches: Batches, distance: int) -> Iterator[Columns]:
    """Link segment members to their component roots, and probes to the roots of their matches."""
    groups = group_by_key(batches, "guest")
    members = pa.Table.from_batches(next(groups)[1])
    members = members.take(np.argsort(gray_rank(_bits(members["code"]))))
    codes = _bits(members["code"])
    fingerprints = numbers(members["fingerprint"])
    index = GrayIndex(codes)
    prefix_mask = _leading_block_mask(distance)

    roots = np.arange(len(codes))
    for left, right in index.search(codes, distance, prefix_mask):
        roots = _union_sets(roots, left, right)
    has_parent = roots != np.arange(len(codes))
    yield fingerprints[has_parent], fingerprints[roots[has_parent]]

    for probes in (batch for _, probe_batches in groups for batch in probe_batches):
        for probe_idx, member_idx in index.search(
            _bits(probes["code"]), distance, prefix_mask
        ):
            probe_idx, root_idx = np.divmod(
                np.unique(probe_idx * len(codes) + roots[member_idx]), len(codes)
            )
            yield numbers(probes["fingerprint"])[probe_idx], fingerprints[root_idx]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _assign_component_ids(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``component_id`` to each fingerprint that has an edge or occurs in multiple rows."""
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = materialise(
        fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("group_size") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
        .withColumnRenamed("group_size", "rows")
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("group_size")
    )
    labelled = join_groups(duplicates, materialise(component_ids), "component")
    return materialise(
        labelled.select(
            "fingerprint", "component_id", F.col("rows").alias("group_size")
        )
    )


def _leading_block_mask(distance: int) -> int:
    return (1 << 64) - (1 << (64 - 64 // (distance + 1)))


def _bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return numbers(column).view(np.uint64)
