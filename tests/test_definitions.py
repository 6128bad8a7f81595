"""Run registered queries and check row counts for those without a SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillhouse.definitions import list_definition_names, get_sql_definition
from tillhouse.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]
SHARED_CATALOG_QUERIES = ("register_catalog", "sql_over_marts", "nightly_delivery_run")
FREE_TEXT_COLUMNS = {"register_catalog": ["description"]}


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since no single query saturates the machine."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        futures = {
            name: (
                serial_pool if name in SHARED_CATALOG_QUERIES else parallel_pool
            ).submit(run_query, name)
            for name in QUERIES
            if name in selected
        }
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_rows_for_non_empty_input(
    results, data_dir, empty_dir, name
):
    row_count = results[name].result().num_rows
    assert row_count <= 1 if data_dir == empty_dir else row_count >= 1
