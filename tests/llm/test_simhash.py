"""Tests for SimHash, the Gray-order index and near-duplicate grouping against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.brute_force import hamming_groups, simhash
from tests.llm.corpora import documents, prose, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.simhash import drop_near_duplicates, link_fingerprints
from tillhouse.operators.components import connected_components
from tillhouse.runtime import create_local_dataframe


def make_clustered_fingerprints() -> list[int]:
    """Generate isolated fingerprints, chains a few bit flips apart, and one dense cluster."""
    rng = random.Random(4)
    fingerprints = {
        0,
        1,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    }
    for value in [rng.getrandbits(64) for _ in range(20)]:
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    centre = rng.getrandbits(64)
    return list(fingerprints | {centre ^ rng.getrandbits(16) << 13 for _ in range(700)})


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize(
    ("size", "distance"), [(1, 2), (9, 64), (None, 0), (None, 2), (None, 7)]
)
def test_index_returns_exactly_the_pairs_within_hamming_distance(size, distance):
    query_codes = np.array(make_clustered_fingerprints(), np.uint64)
    codes = query_codes[np.argsort(gray_rank(query_codes))][:size]
    pairs = [
        pair
        for batch in GrayIndex(codes).search(query_codes, distance)
        for pair in zip(*batch)
    ]
    within_distance = np.bitwise_count(query_codes[:, None] ^ codes) <= distance
    assert sorted(pairs) == list(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize("distance", [2, 3])
def test_preserves_components_when_dense_cluster_spans_segments(spark, distance):
    fingerprints = make_clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = link_fingerprints(
        create_local_dataframe(spark, zip(signed), "fingerprint long"), distance, 120
    )
    groups = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        groups[component].add(node % 2**64)
    expected = [
        group for group in hamming_groups(fingerprints, distance) if len(group) > 1
    ]
    assert sorted(groups.values(), key=min) == sorted(expected, key=min)


def test_fingerprints_and_groups_match_brute_force(spark, corpus_dir):
    texts = read_columns(corpus_dir, "documents", "doc_id", "text")
    docs = [(doc_id, simhash(text)) for doc_id, text in texts]
    expected = Counter()
    for group in hamming_groups([fingerprint for _, fingerprint in docs], 2):
        members = [doc for doc in docs if doc[1] in group]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_id) for doc_id, fingerprint in members
        )
    assert (
        Counter(collect_sorted_rows(queries.near_copies(spark, corpus_dir))) == expected
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    rng = random.Random(1)
    text = prose(rng, 3000)
    other_text = prose(rng, 200)
    rows = [
        (5, text),
        (2, f"{text} again"),
        (2, f"{text} again"),
        (9, other_text),
        (None, text),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [(2,), (9,)]
