"""Brute-force reference implementations of the operators that process documents sequentially."""

from __future__ import annotations

import re
from collections.abc import Sequence

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)), 2
    )


def hamming_groups(fingerprints: Sequence[int], distance: int) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if (current ^ other).bit_count() <= distance
            }
            component += neighbours
            unvisited -= neighbours
        groups.append(set(component))
    return groups


def deduplicate_spans(
    docs: Sequence[tuple[int | None, str | None]], ngram_size: int
) -> list[list[str]]:
    def get_ngrams(text: str | None) -> list[tuple[str, ...]]:
        words = split_words(text)
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids: dict[tuple[str, ...], int] = {}
    for doc_id, text in docs:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in docs:
        duplicate_positions = set()
        for i, ngram in enumerate(get_ngrams(text) if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(i, i + ngram_size))
        deduplicated.append(
            [
                word
                for i, word in enumerate(split_words(text))
                if i not in duplicate_positions
            ]
        )
    return deduplicated
