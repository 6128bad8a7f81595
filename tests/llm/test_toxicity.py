"""Tests for the CNN toxicity classifier, its gradients and threshold calibration."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import INSULTS, prose, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import queries, text_cnn, toxicity
from tillhouse.llm.corpus import read_table, read_training_labels
from tillhouse.llm.text_cnn import CnnSettings, train_cnn
from tillhouse.runtime import create_local_dataframe


def make_text_with_phrase(rng: random.Random, phrase: str) -> bytes:
    return f"{prose(rng, rng.randrange(20))} {phrase} {prose(rng, rng.randrange(20))}".encode()


@pytest.fixture(scope="module")
def network():
    rng = random.Random(0)
    texts = [
        make_text_with_phrase(rng, rng.choice(INSULTS) * (n % 2)) for n in range(200)
    ]
    return train_cnn(texts, np.arange(200) % 2)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    labels = dict(read_columns(f"{data_root}/sf0.1", "labels", "doc_id", "toxic"))
    rows = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .collect()
    )
    for prediction_col in ("predicted", "rejected"):
        confusion = Counter(
            (labels.get(row.doc_id), row[prediction_col]) for row in rows
        )
        assert confusion[1, 1] >= 0.88 * (confusion[1, 1] + confusion[1, 0])
        assert confusion[0, 1] <= 0.02 * (confusion[0, 1] + confusion[0, 0])


def test_scores_every_row(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert Counter(row[:1] for row in rows) == Counter(
        read_columns(corpus_dir, "documents", "doc_id")
    )
    for row in rows:
        in_fold = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert row.held_out == in_fold and 0 <= row.score <= 1
        assert (row.predicted, row.rejected) == (
            row.score >= 0.7,
            row.score >= row.threshold,
        )


@pytest.mark.parametrize(
    ("label", "folds", "held_out"), [("toxic", 3, 1), ("quality", 5, 0)]
)
def test_training_labels_exclude_held_out_fold(
    spark, small_dir, label, folds, held_out
):
    ids = collect_sorted_rows(read_training_labels(spark, small_dir, label), "doc_id")
    assert {zlib.crc32(b"%d" % doc_id) % folds for doc_id in ids} == set(
        range(folds)
    ) - {held_out}


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, odd_corpus, network):
    docs_df = read_table(spark, odd_corpus, "documents")
    filtered_df = toxicity.drop_toxic(
        docs_df, read_training_labels(spark, odd_corpus, "toxic"), network
    )
    expected = [
        row
        for row in docs_df.collect()
        if not any(word in (row.text or "") for word in INSULTS)
    ]
    assert Counter(filtered_df.collect()) == Counter(expected)


def test_training_sample_respects_row_and_size_limits(spark, small_dir):
    tables = read_table(spark, small_dir, "documents"), read_training_labels(
        spark, small_dir, "toxic"
    )
    assert (
        collect_sorted_rows(toxicity.sample_training_texts(*tables, 3, 10**9), "label")
        == [(0,)] * 3 + [(1,)] * 3
    )
    sample = toxicity.sample_training_texts(*tables, 1000, 20_000).collect()
    assert 0 < sum(len(row.text) for row in sample) <= 20_000


def test_detects_single_toxic_word_at_either_end_of_long_text(network):
    filler = b"ka lo " * 50_000
    scores = network.score(
        [filler, b"NITWIT! " + filler, b"", filler + b"nitwit", filler]
    )
    assert (scores > 0.7).tolist() == [False, True, False, True, False]


def test_scores_are_independent_of_batching_and_chunk_size(network, monkeypatch):
    texts = [
        make_text_with_phrase(random.Random(n), INSULTS[0] * (n % 2)) for n in range(9)
    ] + [b""]
    unbatched_scores = [network.score([text])[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert network.score(texts) == pytest.approx(unbatched_scores, abs=1e-6)


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    phrases = ("lost get", "get lost")
    texts = [make_text_with_phrase(rng, phrases[n % 2]) for n in range(1200)]
    labels = np.arange(1200) % 2
    model = train_cnn(texts[:1000], labels[:1000])
    assert np.mean((model.score(texts[1000:]) > 0.5) == labels[1000:]) > 0.9


def test_gradients_match_finite_differences():
    texts = [b"ka lo mi nitwit tu", b"lo mi ka re"]
    labels = np.array([1, 0])
    model = train_cnn(texts, labels, CnnSettings(steps=3, least_documents=1))
    embedding_rows = [model.rows_of(text_cnn._hash_words([text])[0]) for text in texts]
    _, grad_rows, word_grads = text_cnn._backpropagate(model, embedding_rows, labels)

    def perturb_and_compute_loss(delta: float) -> float:
        model.embeddings[row, 2] += delta
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    row = embedding_rows[0][3, 0]
    numerical_grad = (
        perturb_and_compute_loss(1e-3) - perturb_and_compute_loss(-2e-3)
    ) / 2e-3
    assert numerical_grad == pytest.approx(
        word_grads[grad_rows[:, 0] == row, 2].sum(), rel=1e-3
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(labels, score):
    model = train_cnn([b"some text"] * len(labels), np.array(labels))
    assert model.score([b"some text", b""]).tolist() == [score, score]


def test_calibrates_threshold_per_language(spark):
    examples = {"low": (0.05, 0.305), "high": (0.855, 0.99), "plain": (0.1, 0.9)}
    rows = [
        (lang, *example)
        for lang, scores in examples.items()
        for example in enumerate(scores)
    ]
    schema = "language string, label int, score double"
    scored_df = create_local_dataframe(spark, [*rows * 20, ("rare", 1, 0.2)], schema)
    assert dict(toxicity.calibrate_thresholds(scored_df).collect()) == {
        "low": 0.3,
        "high": 0.86,
        "plain": 0.7,
        "rare": 0.7,
    }
