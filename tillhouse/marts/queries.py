"""Query entry points that build marts and dashboard metrics from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PRODUCTS
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.marts import cube, dashboard, revenue, serving
from tillhouse.plans.gold import rebuild_marts
from tillhouse.plans.seeding import create_scratch_lakehouse, store_silver
from tillhouse.sources.raw import LOAD_TIME, DataFolder


def enrich_sales(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Enrich cleaned sales with store and product attributes."""
    data = DataFolder(spark, data_dir)
    sales = data.silver_sales_to_join(PRODUCTS, loaded_at).drop("received_at")
    return cast_decimals_to_double(
        revenue.enrich_sales(sales, data.stores(), data.products())
    )


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned sales with store attributes."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(revenue.join_stores(data.sales(), data.stores()))


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned sales with product attributes."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(revenue.join_products(data.sales(), data.products()))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, transactions and average ticket per store, highest revenue first."""
    return cast_decimals_to_double(
        revenue.sort_by_revenue(_build_store_mart(spark, data_dir), "store_id")
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and distinct products sold per category, highest revenue first."""
    return cast_decimals_to_double(
        revenue.sort_by_revenue(_build_category_mart(spark, data_dir), "category")
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transactions per month, in chronological order."""
    return cast_decimals_to_double(
        revenue.sort_chronological(_build_month_mart(spark, data_dir))
    )


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per product sold, highest revenue first."""
    return cast_decimals_to_double(
        revenue.sort_by_revenue(_build_product_mart(spark, data_dir), "product_id")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, store format and category, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        cube.build_revenue_cube(data.sales(), data.stores(), data.products("category"))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, transaction and store counts, and the average transaction amount."""
    return cast_decimals_to_double(
        dashboard.build_kpi_summary(_build_store_mart(spark, data_dir))
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return cast_decimals_to_double(
        dashboard.compute_category_share(_build_category_mart(spark, data_dir))
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue time series with period labels."""
    return cast_decimals_to_double(
        dashboard.build_monthly_series(_build_month_mart(spark, data_dir))
    )


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by ascending revenue."""
    return cast_decimals_to_double(
        dashboard.rank_stores(_build_store_mart(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with dashboard column labels."""
    return cast_decimals_to_double(
        dashboard.top_products(_build_product_mart(spark, data_dir))
    )


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold marts, then build all five dashboard panels from those tables only."""
    lake = create_scratch_lakehouse(spark)
    store_silver(DataFolder(spark, data_dir), lake)
    rebuild_marts(lake)
    return serving.serve_dashboard(spark, lake.gold_dir)


def labelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product mart with dashboard column labels."""
    return cast_decimals_to_double(
        dashboard.label_products(_build_product_mart(spark, data_dir), "product_id")
    )


def _build_store_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return revenue.build_store_mart(
        revenue.aggregate_sales(data.sales(), "store_id"), data.stores()
    )


def _build_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    totals = revenue.aggregate_sales(data.sales(), "product_id")
    return revenue.build_category_mart(totals, data.products("category"))


def _build_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = DataFolder(spark, data_dir).sales()
    return revenue.build_month_mart(revenue.aggregate_sales(sales, "year", "month"))


def _build_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    totals = revenue.aggregate_sales(data.sales(), "product_id")
    return revenue.build_product_mart(totals, data.products("price_eur"))
