"""Tests for exact deduplication, against reference SQL and at several merge tree depths."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import run_reference_sql, documents
from tests.rows import collect_sorted_rows
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.corpus import read_table
from tillhouse.runtime import create_local_dataframe


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "exact_copies")
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_finds_duplicates_at_any_merge_tree_depth(spark, configure, fan_in):
    configure({"spark.sql.files.minPartitionNum": "40"})
    rows = [
        (doc_id, f"text {doc_id % 500 if doc_id % 3 else 0}") for doc_id in range(3000)
    ]
    groups = {
        text: [n for n, other in rows if other == text] for text in {t for _, t in rows}
    }
    actual = exact_dedup.find_exact_duplicates(
        documents(spark, rows, partitions=13), fan_in
    )
    assert collect_sorted_rows(actual, "doc_id", "keep_id", "group_size") == [
        (doc_id, groups[text][0], len(groups[text])) for doc_id, text in rows
    ]


def test_keeps_one_full_row_per_distinct_text(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    groups = run_reference_sql(odd_corpus, "exact_copies").to_pylist()
    expected = {row["text_sha256"]: row["keep_id"] for row in groups}
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected.values()
    )


def test_equal_digests_merge_only_when_checksums_match():
    key_a, key_b = (b"\1" * 32 + checksum for checksum in (b"a", b"b"))
    runs = [[(key_a, 5, True, 1), (key_b, 3, True, 1)], [(key_a, 4, True, 2)]]
    merged = exact_dedup._merge_runs(np.array(run, exact_dedup._ENTRY) for run in runs)
    assert merged[["id", "size"]].tolist() == [(4, 3), (3, 1)]


def test_raises_on_digest_collision(spark):
    # The collision is synthetic test data.
    rows = [(b"same", b"one"), (b"same", b"two")]
    signatures_df = create_local_dataframe(spark, rows, "signature binary, text binary")
    with pytest.raises(exact_dedup.DigestCollisionError):
        exact_dedup._check_digest_collisions(signatures_df)


def test_dropping_duplicates_shuffles_texts_once(spark, odd_corpus, capsys):
    exact_dedup.drop_exact_duplicates(
        read_table(spark, odd_corpus, "documents")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
