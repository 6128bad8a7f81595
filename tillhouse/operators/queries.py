"""Queries over a data folder for the silver tables and for each individual cleaning step.

The individual steps show the effect of a single rule, which helps debug unexpected silver rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PRODUCTS, SALES, STORES
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import cleaning
from tillhouse.sources.raw import LOAD_TIME, DataFolder


def clean_stores(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return silver stores: the latest typed row per store, with the load time."""
    return DataFolder(spark, data_dir).silver(STORES, loaded_at)


def clean_products(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return silver products: the latest typed row per product, with the load time."""
    return cast_decimals_to_double(
        DataFolder(spark, data_dir).silver(PRODUCTS, loaded_at)
    )


def clean_sales(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return silver sales: the latest valid typed row per sale, with the load time."""
    return cast_decimals_to_double(DataFolder(spark, data_dir).silver(SALES, loaded_at))


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw sales rows cast to their target types; unparseable values become null."""
    return cast_decimals_to_double(_read_typed_sales(spark, data_dir))


def keyed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed sales rows that have a transaction ID."""
    return cast_decimals_to_double(
        _read_typed_sales(spark, data_dir).filter(cleaning.has_key(SALES))
    )


def non_negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed sales rows with non-negative revenue."""
    return cast_decimals_to_double(
        _read_typed_sales(spark, data_dir).filter(cleaning.meets_rule(SALES))
    )


def latest_sales_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per transaction, valid or not, so that reversals are visible."""
    typed_df = cleaning.cast_columns(
        DataFolder(spark, data_dir).portioned(SALES), SALES
    )
    return cast_decimals_to_double(
        cleaning.keep_latest(typed_df.filter(cleaning.has_key(SALES)), SALES)
    )


def stamped_sales(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return all raw sales rows with the load time added."""
    return cleaning.with_load_time(DataFolder(spark, data_dir).raw(SALES), loaded_at)


def _read_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_columns(DataFolder(spark, data_dir).raw(SALES), SALES)
