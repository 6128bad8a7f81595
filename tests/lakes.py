"""Helpers for building test lakehouses from the sample three-store retail chain."""

from __future__ import annotations

from collections.abc import Sequence

from tests.rows import LOADED_AT, raw, get_sample_rows, collect_sorted_rows
from tillhouse.datasets import DATASETS, SALES, Dataset
from tillhouse.operators.cleaning import clean, with_load_time
from tillhouse.plans.gold import rebuild_marts
from tillhouse.plans.layers import MARTS, Lakehouse
from tillhouse.runtime import run_concurrently


def populate_silver(
    lake: Lakehouse, extra_sales: Sequence[dict] = (), bronze: bool = False
) -> Lakehouse:
    """Write the cleaned sample rows to silver and, optionally, the raw rows to bronze."""

    def load_dataset(dataset: Dataset) -> None:
        raw_df = raw(
            lake.spark,
            dataset,
            [*get_sample_rows(dataset), *(extra_sales if dataset is SALES else ())],
        )
        if bronze:
            lake.bronze(dataset).overwrite(raw_df)
        lake.silver(dataset).overwrite(
            with_load_time(clean(raw_df, dataset), LOADED_AT)
        )

    run_concurrently(lake.spark, load_dataset, DATASETS)
    return lake


def populate_all_layers(lake: Lakehouse, extra_sales: Sequence[dict] = ()) -> Lakehouse:
    """Populate the bronze, silver and gold layers."""
    rebuild_marts(populate_silver(lake, extra_sales, bronze=True))
    return lake


def collect_sales_and_marts(lake: Lakehouse) -> list:
    """Collect the sorted rows of the silver sales table and of each mart."""
    return [
        collect_sorted_rows(table.read())
        for table in (lake.silver(SALES), *map(lake.gold, MARTS))
    ]
