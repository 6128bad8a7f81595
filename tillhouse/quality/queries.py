"""Predefined data quality queries over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, SALES
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.joins import union_all
from tillhouse.plans.seeding import create_scratch_lakehouse, store_silver
from tillhouse.quality import completeness, files, rejections, values
from tillhouse.runtime import create_workspace
from tillhouse.sources.raw import LOAD_TIME, DataFolder
from tillhouse.sources.tables import Table

_LOAD_DATE = LOAD_TIME.date()


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered CSV file's columns, rows and malformed rows; flag duplicate files."""
    return files.profile_files(DataFolder(spark, data_dir).csv_files())


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest compatible type for each column of each delivered CSV file."""
    return files.infer_column_types(DataFolder(spark, data_dir).csv_files())


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema mismatches between each delivered CSV file and its target table."""
    return files.check_schema(DataFolder(spark, data_dir).csv_files())


def quarantine_sales(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine rejected sales rows for repair and return them with their rejection reasons."""
    table = Table(spark, path or f"{create_workspace(spark, 'quarantine')}/sales")
    return rejections.quarantine(DataFolder(spark, data_dir).raw(SALES), SALES, table)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose duplicate records have conflicting values."""
    return cast_decimals_to_double(
        rejections.conflicting_duplicates(DataFolder(spark, data_dir).raw(SALES))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw revenue to gold, accounting for rejected and superseded rows."""
    return cast_decimals_to_double(
        rejections.reconcile_revenue(DataFolder(spark, data_dir).raw(SALES))
    )


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue at month-end close with its final revenue."""
    return cast_decimals_to_double(
        rejections.month_restatement(DataFolder(spark, data_dir).raw(SALES))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the three raw tables."""
    data = DataFolder(spark, data_dir)
    return union_all(
        values.column_profile(data.portioned(dataset), dataset) for dataset in DATASETS
    )


def business_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-standard transaction, store and product IDs with their normalised form."""
    return values.get_business_key_repairs(DataFolder(spark, data_dir).raw(SALES))


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw order date string with its parsed date."""
    return values.profile_order_dates(DataFolder(spark, data_dir).raw(SALES))


def city_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's recorded city with the city derived from its name."""
    return values.compare_store_cities(DataFolder(spark, data_dir).stores())


def recomputed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's booked revenue with that computed from price, quantity and discount."""
    return cast_decimals_to_double(
        values.recomputed_revenue(DataFolder(spark, data_dir).sales())
    )


def net_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose booked revenue is inconsistent with their price, quantity and discount."""
    return cast_decimals_to_double(
        values.net_revenue_audit(DataFolder(spark, data_dir).sales())
    )


def unusual_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantity outliers per product, which are likely data entry errors or bulk orders."""
    return cast_decimals_to_double(
        values.unusual_quantities(DataFolder(spark, data_dir).sales())
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product IDs referenced by sales but missing from master data."""
    data = DataFolder(spark, data_dir)
    products = data.products("product_id")
    return cast_decimals_to_double(
        completeness.find_orphan_references(data.sales(), data.stores(), products)
    )


def latest_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer and return each stored table's row count and latest load time."""
    lakehouse = create_scratch_lakehouse(spark)
    store_silver(DataFolder(spark, data_dir), lakehouse)
    return completeness.get_latest_load_times(lakehouse)


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: date = _LOAD_DATE, max_age_days: int = 7
) -> DataFrame:
    """Check the freshness of each silver table and each store's sales feed."""
    data = DataFolder(spark, data_dir)
    return completeness.check_freshness(
        data.sales("store_id"),
        data.stores(),
        data.products("product_id"),
        as_of,
        max_age_days,
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery latency of each store's sales, in days."""
    return completeness.compute_delivery_latency(DataFolder(spark, data_dir).raw(SALES))


def missing_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a store reported no sales."""
    data = DataFolder(spark, data_dir)
    return completeness.find_missing_sales_days(data.sales("store_id"), data.stores())


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily sales count anomalies per store against an eight-week same-weekday baseline."""
    data = DataFolder(spark, data_dir)
    return completeness.detect_daily_volume_anomalies(
        data.sales("store_id"), data.stores()
    )


def transaction_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction numbers missing from the raw sales."""
    return completeness.find_transaction_number_gaps(
        DataFolder(spark, data_dir).raw(SALES)
    )
