"""Tests for quality scoring: text statistics, tree ensembles and their flat array layout."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import documents, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.quality import score_quality, compute_text_statistics
from tillhouse.llm.trees import boost, random_forest
from tillhouse.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def crossed():
    """Return features and labels defined by an XOR interaction between two of the features."""
    features = np.random.default_rng(0).normal(size=(4000, 4))
    return features, ((features[:, 0] > 0) != (features[:, 2] > 0.3)).astype(int)


def test_per_class_recall_on_held_out_documents(spark, data_root):
    labels = dict(read_columns(f"{data_root}/sf0.1", "labels", "doc_id", "quality"))
    rows = (
        queries.quality_scores(spark, f"{data_root}/sf0.1").filter("held_out").collect()
    )
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert confusion[1, 1] >= 0.98 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1])


def test_scores_every_row(spark, corpus_dir):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert Counter(row[:1] for row in rows) == Counter(
        read_columns(corpus_dir, "documents", "doc_id")
    )
    for row in rows:
        in_fold = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        )
        assert (row.held_out, row.predicted) == (
            in_fold,
            row.score >= 0.3,
        ) and 0 <= row.score <= 1


def test_scores_default_to_one_half_without_valid_labels(spark):
    labels_df = create_local_dataframe(
        spark, [(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, label int"
    )
    scores_df = score_quality(documents(spark, [(1, "a"), (2, None)]), labels_df)
    assert collect_sorted_rows(scores_df) == [(1, 0.5), (2, 0.5)]


def test_text_statistics_are_finite_and_independent_of_batching():
    texts = [b"", b"a a a\na a a", b" \n", b"a", "É, b!".encode(), b"x" * 100_000, b""]
    batched = compute_text_statistics(texts)
    assert np.isfinite(batched).all()
    assert np.array_equal(
        batched, np.concatenate([compute_text_statistics([text]) for text in texts])
    )


@pytest.mark.parametrize(("fit", "boundary"), [(boost, 0), (random_forest, 0.5)])
def test_trees_learn_feature_interaction(crossed, fit, boundary):
    features, labels = crossed
    scores = fit(features[:3000], labels[:3000]).total(features[3000:])
    assert np.mean((scores > boundary) == labels[3000:]) > 0.96


def test_vectorised_traversal_matches_per_tree_traversal(crossed):
    features, labels = crossed
    model = boost(features, labels, trees=10)

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        while model.children[node] != node:
            node = model.children[node] + (
                row[model.features[node]] > model.thresholds[node]
            )
        return model.values[node]

    expected = [
        sum(get_leaf_value(root, row) for root in model.roots) for row in features[:100]
    ]
    assert model.total(features[:100]) == pytest.approx(expected)
