"""Tests for substring deduplication against reference SQL and brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.brute_force import deduplicate_spans
from tests.llm.corpora import run_reference_sql, documents
from tillhouse.llm import queries, substring_dedup
from tillhouse.llm.substring_dedup import (
    remove_repeated_passages,
    compute_rolling_hashes,
)
from tillhouse.llm.words import Words


def test_deduplicated_output_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "repeated_passages")
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("window", [1, 7])
def test_dense_overlaps_merge_into_maximal_intervals(spark, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150))
    rows = [(rng.randrange(120), text) for text in texts]
    actual = remove_repeated_passages(
        documents(spark, rows, 5), window, bucket_bytes=300
    ).collect()
    expected = [
        (row[0], " ".join(words))
        for row, words in zip(rows, deduplicate_spans(rows, window))
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    for row in actual:
        assert sum(end - start for start, end in row.removed) == row.n_removed
        assert all(
            previous.end < current.start for previous, current in pairwise(row.removed)
        )


def test_skewed_bucket_is_deduplicated_in_chunks(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 3)
    windows = [
        np.array([(n % 2, 0, n, 0)], substring_dedup._WINDOW_DTYPE)
        for n in reversed(range(20))
    ]
    packed = (
        substring_dedup._pack_windows(window, np.array([0])) for window in windows
    )
    batches = (
        pa.record_batch({"bucket": [0], "windows": payload}) for payload in packed
    )
    duplicate_ids = [
        doc_id
        for ids, *_ in substring_dedup._find_bucket_duplicates(batches, 13)
        for doc_id in ids
    ]
    assert sorted(duplicate_ids) == list(range(2, 20))


@pytest.mark.parametrize("size", [0, 3, 4, 50])
def test_rolling_hashes_match_direct_polynomial_hashes(size):
    symbols = np.random.default_rng(0).integers(0, 2**64, size, dtype=np.uint64)
    windows = (symbols[start : start + 4].tolist() for start in range(size - 3))
    expected = [
        sum(s * 31 ** (3 - i) for i, s in enumerate(window)) % 2**64
        for window in windows
    ]
    assert compute_rolling_hashes(symbols, 4, 31).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("aab\0é \t\v\x1c", max_size=40).map(str.encode), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.split()]
    parsed = Words(texts)
    assert parsed.counts.tolist() == [len(text.split()) for text in texts]
    hashes = parsed.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
