"""Extract the main text of web pages by removing boilerplate repeated across each host.

Each host's distinct pages are partitioned into shards of bounded size. A suffix array over each
shard's tokens counts the pages containing each long substring, and the counts are summed per host,
keyed by a 64-bit substring hash. A block is boilerplate if shared substrings cover both the block
and most of the host's text in the same template slot. The remaining blocks form the output, so
the result does not depend on how the host was sharded.

The hashes are larger than the pages. To limit disk usage, the sharded pages are materialised once
and a large corpus is processed in sequential waves, each releasing its shuffle files before the
next starts.

Repetition alone is not a sufficient signal. Quotations can repeat and still be article content, so
slots are evaluated as a whole. Comments and rotating adverts do not repeat, and a host may have
only one page, so content that the markup places outside the article is also removed.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import interval_mask, expand_ranges, find_run_starts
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
from tillhouse.llm.html_blocks import Block, Zone, parse_text_blocks
from tillhouse.llm.suffix_array import pages_sharing
from tillhouse.llm.words import Words, mix64
from tillhouse.operators.joins import broadcast_if_small, lookup, union_all
from tillhouse.runtime import (
    materialise,
    releasing_shuffles,
    repartition_for_parallelism,
)
from tillhouse.sources.tables import PARQUET_CODEC

PAGES_PER_GROUP = 128

# Limits memory per suffix array. Each group is still classified using host-wide counts.
_MOST_GROUP_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 4
# Minimum HTML size per wave. The number of waves affects disk usage, never the output.
_LEAST_WAVE_BYTES = 32 << 20
_MAX_WAVES = 4
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying repeated text as boilerplate.

    Attributes:
        tokens: Minimum substring length in tokens. A block's two boundaries also count as tokens.
        covered_share: Minimum fraction of a block, and of its slot, covered by repeated substrings.
        host_share: Minimum fraction of a host's pages that must contain a substring for it to count
            inside explicit article markup.
        least_pages: Minimum number of pages required in addition to ``host_share``.
    """

    tokens: int = 6
    covered_share: float = 0.6
    host_share: float = 0.9
    least_pages: int = 6


def extract_main_text(
    pages: DataFrame,
    thresholds: RepetitionThresholds = RepetitionThresholds(),
    group_pages: int = PAGES_PER_GROUP,
) -> DataFrame:
    """Extract each page's main text as newline-separated blocks in document order.

    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host in their URL are evaluated individually. Every row is returned, including
    those with null or duplicate ids. Duplicate pages are counted once and keep their text. Other
    columns are ignored, and empty input produces empty output.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        thresholds: Thresholds for removing repeated text.
        group_pages: Approximate number of a host's pages per suffix array; fewer for large pages.
            Controls task memory usage and does not affect the output.

    Returns:
        ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    pages = pages.select(page_id, url, html.alias("html"))
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    pages = pages.withColumn(
        "host", F.nvl2(host, F.xxhash64(host), F.xxhash64(F.lit(0), "html"))
    )
    with releasing_shuffles(pages.sparkSession):
        large_hosts, num_waves = _plan_host_shards(pages, group_pages)
        parsed = materialise(_shard_pages(pages, large_hosts), PARQUET_CODEC)
        blocks = _compute_block_coverage(parsed.filter("is_new"), num_waves, thresholds)
        boilerplate = materialise(_find_boilerplate_blocks(blocks, thresholds))
    annotated = lookup(
        parsed.select("page_id", "url", "content", "blocks"), boilerplate, "content"
    )
    texts = map_batches(
        annotated, _render_texts, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_host_texts(
    pages: Sequence[Sequence[Block]], thresholds: RepetitionThresholds
) -> list[str]:
    """Extract the main text of each page for a single host that fits in memory."""
    candidates = [_select_content_blocks(page) for page in pages]
    distinct_pages = [page for page in dict.fromkeys(candidates) if page]
    if not distinct_pages:
        return [""] * len(pages)
    stream = _TokenStream(distinct_pages, thresholds)
    blocks = stream.coverage(stream.pages_sharing(), len(distinct_pages))
    slot_idx = np.unique(blocks["slot"], return_inverse=True)[1]
    for name in ("words", "repeated"):
        blocks[f"slot_{name}"] = np.bincount(slot_idx, blocks[name])[slot_idx]
    page_masks = np.split(
        _is_boilerplate(blocks, thresholds), find_run_starts(stream.page_of)[1:]
    )
    texts = {
        page: _strip_boilerplate(page, np.flatnonzero(mask))
        for page, mask in zip(distinct_pages, page_masks)
    }
    return [texts.get(page, "") for page in candidates]


def _parse_pages(batches: Batches) -> Iterator[Columns]:
    """Parse pages map-side so that only the compressed visible text is shuffled.

    Duplicates within a host share a ``content`` hash. Only the first in each task has ``is_new`` set.
    """
    seen = set()
    for batch in split_by_bytes(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = _select_content_blocks(
                parse_text_blocks(html.decode(errors="replace"))
            )
            encoded = json.dumps(page, ensure_ascii=False).encode()
            content_hash = hashlib.blake2b(
                b"%d" % host + encoded, digest_size=16
            ).digest()
            is_new = bool(page) and content_hash not in seen
            seen.add(content_hash)
            rows.append((content_hash, len(encoded), is_new, zlib.compress(encoded, 1)))
        yield batch["page_id"], batch["url"], batch["host"], *map(list, zip(*rows))


def _decode_blocks(batch: pa.RecordBatch) -> list[list[Block]]:
    pages = (json.loads(page) for page in batch["blocks"].to_pylist())
    return [[Block(*block) for block in page] for page in pages]


def _plan_host_shards(pages: DataFrame, group_pages: int) -> tuple[DataFrame, int]:
    """Return the hosts that need multiple ``shards`` or ``turns``, and the number of waves.

    A host too large for one wave spans ``turns`` waves, each counting a subset of its substrings.
    """
    size_aggs = (F.count("*").alias("pages"), F.sum(F.length("html")).alias("size"))
    host_stats = materialise(pages.groupBy("host").agg(*size_aggs))
    total_bytes = host_stats.agg(F.sum("size")).first()[0] or 1
    num_waves = min(max(total_bytes // _LEAST_WAVE_BYTES, 1), _MAX_WAVES)
    num_shards = F.ceil(
        F.greatest(F.col("pages") / group_pages, F.col("size") / _MOST_GROUP_BYTES)
    )
    waves_per_host = F.ceil(F.col("size") / total_bytes * num_waves)
    shard_plan = host_stats.select(
        "host", num_shards.alias("shards"), waves_per_host.alias("turns")
    )
    return shard_plan.filter("shards > 1 OR turns > 1"), num_waves


def _shard_pages(pages: DataFrame, large_hosts: DataFrame) -> DataFrame:
    """Parse all rows into ``blocks``, cluster by ``shard`` and set ``is_new`` once per distinct page."""
    parsed = map_batches(
        pages,
        _parse_pages,
        "page_id long, url string, host long, content binary, size long, is_new boolean, "
        "blocks binary",
    )
    with_plan = parsed.join(broadcast_if_small(large_hosts), "host", "left")
    content_shard = F.xxhash64("host", F.pmod(F.xxhash64("content"), F.col("shards")))
    # Known duplicates are never counted, so they do not need to be co-located.
    shard = F.when(F.col("is_new"), content_shard).otherwise(
        F.xxhash64("page_id", "url")
    )
    partitioned = repartition_for_parallelism(
        with_plan.fillna(1, ["shards", "turns"]).withColumn("shard", shard), "shard"
    )
    ordered = partitioned.sortWithinPartitions("shard", "content")
    return map_batches(
        ordered, _deduplicate_and_decompress, ", ".join(map(" ".join, ordered.dtypes))
    )


def _deduplicate_and_decompress(batches: Batches) -> Iterator[Columns]:
    """Clear ``is_new`` on duplicates from different tasks and decompress each page.

    Pages compress much better together in storage than individually.
    """
    prev_hash = None
    for batch in split_by_bytes(batches, "blocks"):
        is_first = []
        for content_hash, is_new in zip(
            batch["content"].to_pylist(), batch["is_new"].to_pylist()
        ):
            is_first.append(is_new and content_hash != prev_hash)
            prev_hash = content_hash if is_new else prev_hash
        updated_columns = {
            "is_new": is_first,
            "blocks": [*map(zlib.decompress, batch["blocks"].to_pylist())],
        }
        yield [updated_columns.get(name, batch[name]) for name in batch.column_names]


def _materialise_sequentially(waves: Iterable[DataFrame]) -> DataFrame:
    return union_all(materialise(wave, PARQUET_CODEC) for wave in waves)


def _compute_block_coverage(
    distinct_pages: DataFrame, num_waves: int, rule: RepetitionThresholds
) -> DataFrame:
    """Return one row per block of each distinct page, with its host-wide repetition coverage."""
    counts_schema = "shard long, hashes binary, counts binary"
    pages = distinct_pages.drop("page_id", "url", "is_new")
    host_counts = materialise(
        pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    # Pages are about half the size of their hashes, so they need half as many waves.
    num_page_waves = -(-num_waves // 2)

    def find_wave_repeats(wave: int) -> DataFrame:
        host_wave = (F.pmod("host", F.lit(num_waves)) + wave) % num_waves
        wave_pages = pages.withColumn("turn", host_wave).filter(
            F.col("turn") < F.col("turns")
        )
        count_substrings = partial(
            _count_substrings, rule=rule, most_bytes=_MOST_GROUP_BYTES
        )
        partial_counts = map_batches(
            wave_pages, count_substrings, f"bucket long, {counts_schema}"
        )
        return map_groups(partial_counts, ["bucket"], _sum_counts, counts_schema)

    def compute_wave_coverage(wave: int) -> DataFrame:
        in_wave = F.pmod("shard", F.lit(num_page_waves)) == wave
        wave_pages = lookup(pages.filter(in_wave), host_counts, "host")
        pages_and_counts = wave_pages.unionByName(
            repeat_counts.filter(in_wave), allowMissingColumns=True
        )
        return map_groups(
            pages_and_counts.withColumn("is_page", F.isnotnull("content")),
            ["shard", "is_page", "content"],
            partial(_compute_shard_coverage, rule=rule, most_bytes=_MOST_GROUP_BYTES),
            "host long, content binary, block long, slot long, zone long, words long, "
            "repeated long, everywhere long",
        )

    repeat_counts = _materialise_sequentially(map(find_wave_repeats, range(num_waves)))
    return _materialise_sequentially(map(compute_wave_coverage, range(num_page_waves)))


def _count_substrings(
    batches: Batches, rule: RepetitionThresholds, most_bytes: int
) -> Iterator[Columns]:
    """Yield each shard's page counts for the substrings in this wave, bucketed by hash."""
    shards = (
        _rebatch_by_bytes(pages, most_bytes)
        for _, pages in group_by_key(batches, "shard")
    )
    for batch in chain.from_iterable(shards):
        shard_info = batch.select(["host", "shard", "shards", "turn", "turns"])[
            :1
        ].to_pylist()[0]
        stream = _TokenStream(_decode_blocks(batch), rule)
        positions, hashes = stream.substrings()
        in_wave = hashes % shard_info["turns"] == shard_info["turn"]
        hashes, first_idx = np.unique(hashes[in_wave], return_index=True)
        counts = stream.pages_sharing()[positions[in_wave][first_idx]].astype(np.uint32)
        num_buckets = -(
            -shard_info["shards"] // (_SHARDS_PER_BUCKET * shard_info["turns"])
        )
        bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
        starts = find_run_starts(bucket_ids)
        yield (
            bucket_ids[starts] + shard_info["host"],
            np.full(len(starts), shard_info["shard"]),
            to_blobs(hashes, starts),
            to_blobs(counts, starts),
        )


def _sum_counts(batches: Batches) -> Iterator[Columns]:
    """Yield host-wide page counts for each shard's substrings that occur on multiple pages."""
    batch = pa.concat_batches(list(batches))
    hashes = from_blobs(batch["hashes"], np.uint64)
    counts = from_blobs(batch["counts"], np.uint32)
    substring_idx = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(substring_idx, counts).astype(np.uint32)[substring_idx]
    hashes_per_row = numbers(pc.binary_length(batch["hashes"])) // hashes.itemsize
    is_repeated = totals > 1
    shard_ids = np.repeat(numbers(batch["shard"]), hashes_per_row)[is_repeated]
    starts = find_run_starts(shard_ids)
    yield shard_ids[starts], to_blobs(hashes[is_repeated], starts), to_blobs(
        totals[is_repeated], starts
    )


def _compute_shard_coverage(
    batches: Batches, rule: RepetitionThresholds, most_bytes: int
) -> Iterator[Columns]:
    """Compute a shard's block coverage from host-wide counts, which must precede the page rows."""
    repeated_hashes = np.empty(0, np.uint64)
    totals = np.empty(0, np.uint32)
    for is_page, group_batches in group_by_key(batches, "is_page"):
        if not is_page:
            repeat_counts = pa.concat_batches(list(group_batches))
            repeated_hashes, first_idx = np.unique(
                from_blobs(repeat_counts["hashes"], np.uint64), return_index=True
            )
            totals = from_blobs(repeat_counts["counts"], np.uint32)[first_idx]
            continue
        for batch in _rebatch_by_bytes(group_batches, most_bytes):
            stream = _TokenStream(_decode_blocks(batch), rule)
            page_counts = np.ones(len(stream.tokens), np.int64)
            if len(repeated_hashes):
                positions, hashes = stream.substrings()
                idx = np.minimum(
                    np.searchsorted(repeated_hashes, hashes), len(repeated_hashes) - 1
                )
                page_counts[positions] = np.where(
                    repeated_hashes[idx] == hashes, totals[idx], 1
                )
            blocks = stream.coverage(page_counts, batch["host_pages"][0].as_py())
            yield *batch.select(["host", "content"]).take(
                stream.page_of
            ).columns, *blocks.values()


def _find_boilerplate_blocks(
    blocks: DataFrame, rule: RepetitionThresholds
) -> DataFrame:
    """Collect boilerplate block indices into ``marked`` for each ``content`` hash that has any."""
    blocks = blocks.withColumn("slot", F.xxhash64("host", "slot"))
    slot_totals = blocks.groupBy("slot").agg(
        F.sum("words").alias("slot_words"), F.sum("repeated").alias("slot_repeated")
    )
    with_totals = lookup(blocks, slot_totals, "slot")
    boilerplate = with_totals.filter(_is_boilerplate(with_totals, rule))
    return boilerplate.groupBy("content").agg(F.collect_list("block").alias("marked"))


def _render_texts(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_bytes(batches, "blocks"):
        pages = zip(_decode_blocks(batch), batch["marked"].to_pylist())
        yield batch["page_id"], batch["url"], [
            _strip_boilerplate(page, indices or ()) for page, indices in pages
        ]


def _rebatch_by_bytes(batches: Batches, most_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for row_idx, size in enumerate(batch["size"].to_pylist()):
            if buffered_bytes > most_bytes:
                yield pa.concat_batches([*buffer, batch[start:row_idx]])
                buffer, buffered_bytes, start = [], 0, row_idx
            buffered_bytes += size
        buffer.append(batch[start:])
    yield pa.concat_batches(buffer)


def _select_content_blocks(page: Sequence[Block]) -> tuple[Block, ...]:
    """Select blocks using the highest zone cutoff that retains at least 5% of non-boilerplate text."""
    sizes = [
        sum(len(block.text) for block in page if block.zone >= zone) for zone in Zone
    ]
    min_zone = max(zone for zone in Zone if 20 * sizes[zone] >= sizes[Zone.UNMARKED])
    return tuple(block for block in page if block.zone >= min_zone)


def _is_boilerplate(
    blocks: DataFrame | dict[str, np.ndarray], rule: RepetitionThresholds
) -> Column | np.ndarray:
    """Return whether each block is boilerplate, based on block-level and slot-level coverage."""

    def meets_coverage(covered_col: str, total_col: str) -> Column | np.ndarray:
        return blocks[covered_col] >= rule.covered_share * blocks[total_col]

    in_template = meets_coverage("repeated", "words") & meets_coverage(
        "slot_repeated", "slot_words"
    )
    return meets_coverage("everywhere", "words") | (
        in_template & (blocks["zone"] < Zone.ARTICLE.value)
    )


def _strip_boilerplate(
    page: Sequence[Block], boilerplate_indices: Sequence[int]
) -> str:
    """Return a page's text with its boilerplate blocks removed.

    Heavy repetition indicates a near-duplicate page rather than boilerplate, so article blocks are
    retained if over 50% of the page's words are flagged, and all blocks if over 95% are.
    """
    drop_indices = set()
    if len(boilerplate_indices):
        word_counts = [len(block.text.encode().split()) for block in page]
        flagged_ratio = sum(word_counts[i] for i in boilerplate_indices) / sum(
            word_counts
        )
        drop_indices = {
            i
            for i in boilerplate_indices
            if flagged_ratio <= (0.5 if page[i].zone == Zone.ARTICLE else 0.95)
        }
    return "\n".join(
        block.text for i, block in enumerate(page) if i not in drop_indices
    )


class _TokenStream:
    """Concatenated block ``tokens`` for distinct pages. ``page_of`` maps each block to its page.

    Each block is delimited by two slot tokens, and each page ends with a unique sentinel token.
    """

    def __init__(self, pages: Sequence[Sequence[Block]], rule: RepetitionThresholds):
        texts, slots, zones = zip(*(block for page in pages for block in page))
        self._rule = rule
        self._slots = np.array(slots, np.int64)
        self._zones = np.array(zones)
        self.page_of, self._numbers = expand_ranges(
            0, np.array([len(page) for page in pages])
        )
        words = Words([text.encode() for text in texts])
        is_last_block = np.diff(self.page_of, append=-1) != 0
        block_idx, offsets = expand_ranges(0, words.counts + 2 + is_last_block)
        self._block_of = block_idx
        self._is_word = (offsets > 0) & (offsets <= words.counts[block_idx])
        self._is_end = offsets > words.counts[block_idx] + 1
        delimiters = np.where(
            self._is_end, ~self.page_of[block_idx], self._slots[block_idx]
        )
        self.tokens = mix64(delimiters.view(np.uint64))
        self.tokens[self._is_word] = words.hashes()

    def pages_sharing(self) -> np.ndarray:
        """Count the pages in this stream that contain the substring starting at each position."""
        return pages_sharing(
            self.tokens, self.page_of[self._block_of], self._rule.tokens
        )

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each substring contained within a single page."""
        page_ends = np.flatnonzero(self._is_end)[self.page_of[self._block_of]]
        positions = np.flatnonzero(
            np.arange(len(page_ends)) + self._rule.tokens <= page_ends
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(self._rule.tokens):
            hashes = mix64(hashes + self.tokens[positions + offset])
        return positions, hashes

    def coverage(
        self, page_counts: np.ndarray, num_host_pages: int
    ) -> dict[str, np.ndarray]:
        """Count each block's words and how many of them are covered by repeated substrings.

        ``page_counts`` is the number of the host's pages containing the substring at each position.
        In the result, ``words`` is the total, ``repeated`` counts words shared with any other page,
        and ``everywhere`` counts words shared by nearly all of the host's pages.
        """
        rule = self._rule

        def count_words(mask: np.ndarray | bool) -> np.ndarray:
            return np.bincount(
                self._block_of[self._is_word & mask], minlength=len(self._slots)
            )

        def build_coverage_mask(min_pages: float) -> np.ndarray:
            starts = np.flatnonzero(page_counts >= min_pages)
            return interval_mask(starts, starts + rule.tokens, len(page_counts))

        return {
            "block": self._numbers,
            "slot": self._slots,
            "zone": self._zones,
            "words": count_words(True),
            "repeated": count_words(build_coverage_mask(2)),
            "everywhere": count_words(
                build_coverage_mask(
                    max(rule.host_share * num_host_pages, rule.least_pages)
                )
            ),
        }
