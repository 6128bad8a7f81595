"""Test that no task buffers an entire Parquet row group, even though a single task reads it."""

from __future__ import annotations

import pytest

from tests.rows import collect_sorted_rows
from tests.workload import (
    SALES_COUNT,
    profile_query,
    with_small_tasks,
    write_retail_data,
    write_single_row_group_data,
)
from tillhouse.datasets import SALES
from tillhouse.registry import discover_queries
from tillhouse.sources.raw import DataFolder

QUERIES = discover_queries()

BUFFERING_QUERIES = [
    "clean_sales",
    "latest_sales_copies",
    "column_profile",
    "recomputed_revenue",
    "net_revenue_audit",
    "stratified_sales_sample",
    "unusual_quantities",
    "stream_store_revenue",
]


@pytest.fixture(scope="module")
def unsplit_dir(spark, tmp_path_factory) -> str:
    return write_single_row_group_data(spark, tmp_path_factory.mktemp("unsplit"))


@pytest.mark.parametrize("name", BUFFERING_QUERIES)
def test_no_task_buffers_most_of_a_large_row_group(spark, unsplit_dir, name):
    profile = profile_query(with_small_tasks(spark), QUERIES[name], unsplit_dir)
    assert profile.rows == sorted(
        collect_sorted_rows(QUERIES[name](spark, unsplit_dir)), key=repr
    )
    assert 0 < profile.held_rows < SALES_COUNT / 2


def test_splittable_input_is_not_repartitioned(spark, tmp_path):
    df = DataFolder(
        with_small_tasks(spark), write_retail_data(spark, tmp_path)
    ).portioned(SALES)
    assert profile_query(spark, lambda _: df).shuffled_bytes == 0
