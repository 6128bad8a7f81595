"""Shared corpus fixtures for the operator tests."""

from __future__ import annotations

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus_dir(
        tmp_path_factory.mktemp("odd_corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus_dir(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["odd_corpus", "small_dir", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrise a test over the edge-case, regular and empty corpora."""
    return request.getfixturevalue(request.param)
