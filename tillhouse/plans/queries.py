"""Entry points that run the layer jobs on a data folder, each in an isolated lakehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, PRODUCTS, SALES
from tillhouse.functions.dates import received_between
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.governance.catalog import register_catalog
from tillhouse.operators.cleaning import clean
from tillhouse.operators.joins import union_all
from tillhouse.plans import extras, gold, rollback, silver
from tillhouse.plans.deliveries import merge_deliveries, with_merge_action
from tillhouse.plans.history import build_version_history
from tillhouse.plans.incremental import apply_sales_batch, summarise_month_changes
from tillhouse.plans.layers import MARTS, SCHEMA_BY_DATASET
from tillhouse.plans.nightly import run_deliveries
from tillhouse.plans.seeding import (
    create_lakehouse_from_raw,
    create_scratch_lakehouse,
    store_bronze,
    store_silver,
)
from tillhouse.plans.upsert import upsert
from tillhouse.runtime import (
    checkpoint,
    run_concurrently,
    materialise,
    create_workspace,
)
from tillhouse.sources.raw import LOAD_TIME, DataFolder
from tillhouse.sources.tables import Table


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze tables into silver and return the row count reconciliation."""
    return silver.build_silver(
        create_lakehouse_from_raw(DataFolder(spark, data_dir)), LOAD_TIME
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run :func:`build_silver`, returning the same reconciliation without writing anything."""
    data = DataFolder(spark, data_dir)
    return union_all(
        silver.reconcile_row_counts(
            data.raw(dataset), clean(data.raw(dataset), dataset, dataset.key), dataset
        )
        for dataset in DATASETS
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts from the silver tables and return their control totals."""
    lake = create_scratch_lakehouse(spark)
    store_silver(DataFolder(spark, data_dir), lake)
    return cast_decimals_to_double(gold.build_gold(lake))


def merge_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending sales files into silver and return the table with each row's merge action."""
    data = DataFolder(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    store_silver(data, lake, [SALES])
    changes = merge_deliveries(
        lake, SALES, data.csv_files(), data.json_files(), LOAD_TIME
    )
    merged = with_merge_action(lake.silver(SALES).read(), changes, SALES)
    return cast_decimals_to_double(
        merged.select(*SALES.columns, "received_at", "merge_action")
    )


def merge_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending product files into silver and return the table with the previous prices."""
    data = DataFolder(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    store_silver(data, lake, [PRODUCTS])
    changes = merge_deliveries(lake, PRODUCTS, data.csv_files(), loaded_at=LOAD_TIME)
    merged = with_merge_action(lake.silver(PRODUCTS).read(), changes, PRODUCTS)
    previous_price = F.col("previous.price_eur").alias("previous_price_eur")
    return cast_decimals_to_double(
        merged.select(*PRODUCTS.columns, "received_at", previous_price, "merge_action")
    )


def refresh_gold_incrementally(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[str] = ("2024-10-01", "2024-12-01"),
) -> DataFrame:
    """Build gold from the initial sales, apply later sales in batches, and compare the marts.

    Each batch contains the rows received between its start and the next batch's start.
    """
    data = DataFolder(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    store_silver(data, lake, sales_before=batch_starts[0])
    gold.rebuild_marts(lake)
    previous = checkpoint(gold.read_revenue_per_group(lake))
    for start, end in pairwise([*batch_starts, None]):
        batch = data.raw(SALES).filter(received_between(start, end))
        apply_sales_batch(lake, start, materialise(batch), LOAD_TIME)
    return cast_decimals_to_double(
        gold.with_previous_revenue(gold.read_revenue_per_group(lake), previous)
    )


def reload_changed_months(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2025-01-01"
) -> DataFrame:
    """Upsert sales received on or after the cutoff into silver and summarise changes by month."""
    data = DataFolder(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    store_silver(data, lake, [SALES], sales_before=cutoff_date)
    late_sales = data.raw(SALES).filter(received_between(cutoff_date, None))
    changes = upsert(lake.silver(SALES), materialise(late_sales), SALES, LOAD_TIME)
    return cast_decimals_to_double(
        summarise_month_changes(lake.silver(SALES).read(), changes)
    )


def nightly_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files and compare the catalog-registered marts before and after."""
    data = DataFolder(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    run_concurrently(
        spark, lambda seed_layer: seed_layer(data, lake), (store_silver, store_bronze)
    )
    gold.rebuild_marts(lake)
    register_catalog(lake)

    def read_catalog_marts() -> DataFrame:
        marts = {
            mart: spark.table(f"{SCHEMA_BY_DATASET[mart]}.{mart}") for mart in MARTS
        }
        return gold.union_marts(marts)

    previous = checkpoint(read_catalog_marts())
    run_deliveries(lake, data.csv_files(), data.json_files(), LOAD_TIME)
    return cast_decimals_to_double(
        gold.with_previous_revenue(read_catalog_marts(), previous)
    )


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from only the pending CSV files and return each record's extra column values."""
    lake = create_scratch_lakehouse(spark)
    extras.load_with_extras(DataFolder(spark, data_dir).csv_files(), lake, LOAD_TIME)
    return extras.read_extra_values(lake)


def roll_back_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 2),
    end: datetime = datetime(2024, 12, 9),
) -> DataFrame:
    """Roll back a window of deliveries in silver and gold and return the outcome for each sale."""
    data = DataFolder(spark, data_dir)
    lake = create_lakehouse_from_raw(data)
    store_silver(data, lake)
    gold.rebuild_marts(lake)
    affected_sales = rollback.get_sales_in_load_window(lake, start, end)
    before = materialise(affected_sales.select(SALES.key, "received_at", "revenue_eur"))
    rollback.roll_back_load(lake, start, end, LOAD_TIME)
    output_cols = (
        "order_date",
        "store_id",
        "product_id",
        "quantity",
        "revenue_eur",
        "received_at",
    )
    outcomes = rollback.with_rollback_action(before, lake.silver(SALES).read())
    return cast_decimals_to_double(
        outcomes.select(
            SALES.key, "rollback_action", *output_cols, "previous_revenue_eur"
        )
    )


def product_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite the product history table with every version of each product and return it."""
    table = Table(
        spark, path or f"{create_workspace(spark, 'history')}/product_history"
    )
    table.overwrite(
        build_version_history(DataFolder(spark, data_dir).raw(PRODUCTS), PRODUCTS)
    )
    return cast_decimals_to_double(table.read())
