"""Helpers to seed a new lakehouse from a data folder, for backfills and trial runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillhouse.datasets import DATASETS, SALES, Dataset
from tillhouse.functions.dates import received_between
from tillhouse.operators.cleaning import clean, with_load_time
from tillhouse.plans.layers import Lakehouse
from tillhouse.runtime import run_concurrently, create_workspace
from tillhouse.sources.raw import LOAD_TIME, RAW_TABLE_NAMING, DataFolder


def create_scratch_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the session's shared scratch space."""
    return Lakehouse.at(spark, create_workspace(spark, "lakehouse"))


def create_lakehouse_from_raw(data: DataFolder) -> Lakehouse:
    """Create a lakehouse that uses a data folder's raw tables as bronze without copying them."""
    return replace(
        create_scratch_lakehouse(data.spark),
        bronze_dir=data.path,
        bronze_naming=RAW_TABLE_NAMING,
    )


def store_bronze(data: DataFolder, lake: Lakehouse) -> None:
    """Copy a data folder's raw tables into a bronze layer that can accept later deliveries."""
    run_concurrently(
        lake.spark,
        lambda dataset: lake.bronze(dataset).overwrite(data.raw(dataset)),
        DATASETS,
    )


def store_silver(
    data: DataFolder,
    lake: Lakehouse,
    datasets: Sequence[Dataset] = DATASETS,
    sales_before: str | None = None,
) -> None:
    """Clean a data folder's raw tables and write them to silver.

    If ``sales_before`` is set, only sales received before that date are included.
    """

    def write_dataset(dataset: Dataset) -> None:
        raw = data.raw(dataset)
        if dataset is SALES:
            raw = raw.filter(received_between(None, sales_before))
        cleaned = clean(raw, dataset, keys_first=dataset is SALES)
        lake.silver(dataset).overwrite(with_load_time(cleaned, LOAD_TIME))

    run_concurrently(lake.spark, write_dataset, datasets)
