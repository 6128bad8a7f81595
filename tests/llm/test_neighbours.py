"""Tests for Hilbert keys and approximate nearest-neighbour search against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import neighbours, queries
from tillhouse.llm.hilbert import hilbert_keys
from tillhouse.llm.neighbours import find_nearest_neighbours, compute_segment_size
from tillhouse.runtime import create_local_dataframe


def cosine_similarities(
    vectors: dict[int, np.ndarray], query_id: int
) -> dict[int, float]:
    """Return the query's cosine similarity to every other vector, in descending order."""
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scores = (unit_vectors * vectors[query_id] / np.linalg.norm(vectors[query_id])).sum(
        axis=1
    )
    ranked = sorted(zip(-scores, vectors))
    return {vec_id: -score for score, vec_id in ranked if vec_id != query_id}


def recall(
    results: list[tuple], vectors: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    """Validate ranks and scores against brute force, then return recall@5."""
    assert [row[:2] for row in results] == list(product(sorted(query_ids), range(1, 6)))
    hits = 0
    for query_id in query_ids:
        exact = cosine_similarities(vectors, query_id)
        actual = {vec_id: score for qid, _, vec_id, score in results if qid == query_id}
        assert list(actual) == [vec_id for vec_id in exact if vec_id in actual]
        assert actual == pytest.approx(
            {vec_id: exact[vec_id] for vec_id in actual}, abs=1e-12
        )
        hits += len(actual.keys() & list(exact)[:5])
    return hits / len(results)


def create_vectors_df(spark, vectors: dict[int, np.ndarray]):
    rows = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_supplied_embeddings(spark, data_root):
    rows = read_columns(f"{data_root}/sf0.1", "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    results = collect_sorted_rows(queries.similar_vectors(spark, f"{data_root}/sf0.1"))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
        >= 0.9
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_search_window_calibrated_on_sample_generalises_to_other_queries(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(4000, 24))))
    df = create_vectors_df(spark, vectors)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id < 400"), 5, calibration_queries=80
    )
    assert 0.9 <= recall(collect_sorted_rows(result_df), vectors, list(range(400))) < 1


def test_narrow_windows_give_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(400, 48)), 10, axis=0)
    vectors = dict(
        enumerate(rng.permutation(centres + rng.normal(0, 0.15, centres.shape)))
    )
    df = create_vectors_df(spark, vectors)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id < 100"), 5, curves=8, reach=12
    )
    assert recall(collect_sorted_rows(result_df), vectors, list(range(100))) >= 0.95


def test_segment_size_scales_with_window_and_does_not_affect_results(
    spark, monkeypatch
):
    assert [compute_segment_size(reach, 64) for reach in (32, 20_000, 10**9)] == [
        512,
        10_000,
        65_536,
    ]
    df = create_vectors_df(
        spark, dict(enumerate(np.random.default_rng(2).normal(size=(400, 16))))
    )
    single_segment_rows = collect_sorted_rows(
        find_nearest_neighbours(df, df, 5, curves=2, reach=30)
    )
    monkeypatch.setattr(neighbours, "_LEAST_SEGMENT_VECTORS", 1)
    assert (
        collect_sorted_rows(find_nearest_neighbours(df, df, 5, curves=2, reach=30))
        == single_segment_rows
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_corpus):
    rows = read_columns(odd_corpus, "embeddings", "vec_id", "embedding")
    vectors = {
        n: np.array(vector)
        for n, vector in rows
        if n is not None and not 150 <= n < 500
    }
    results = collect_sorted_rows(queries.similar_vectors(spark, odd_corpus))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
        == 1
    )
    assert [row[2] for row in results if row[0] == 1350] == [50, 1000, 1025, 1050, 1075]


def test_unseen_query_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_vectors_df(
        spark, {1: np.array([1e200, 0]), 2: np.array([0, -1e-200])}
    )
    result_df = find_nearest_neighbours(
        vectors_df, create_vectors_df(spark, {9: np.array([0.0, 2.0])}), 5
    )
    assert collect_sorted_rows(result_df) == [(9, 1, 1, 0.0), (9, 2, 2, -1.0)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.similar_vectors(spark, empty_corpus).isEmpty()
