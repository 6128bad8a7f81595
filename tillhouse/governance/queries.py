"""Predefined catalog and data dictionary jobs that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.governance import catalog, dictionary
from tillhouse.plans.gold import rebuild_marts
from tillhouse.plans.seeding import create_scratch_lakehouse, store_silver
from tillhouse.runtime import create_workspace
from tillhouse.sources.raw import DataFolder
from tillhouse.sources.tables import Table

PRODUCTS_ABOVE_CATEGORY_AVERAGE = """
SELECT product.product_id,
       product.product_name,
       product.category,
       product.is_private_label,
       sold.total_revenue,
       peers.total_revenue AS category_revenue,
       double(sold.total_revenue) / double(peers.total_revenue) AS share_of_category
FROM analytics.revenue_by_product AS sold
JOIN products.products AS product ON product.product_id = sold.product_id
JOIN analytics.revenue_by_category AS peers ON peers.category = sold.category
WHERE sold.total_revenue * peers.products_sold > peers.total_revenue
"""


def register_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, register their tables, and list them from the catalog."""
    _publish(spark, data_dir)
    return catalog.list_tables(spark)


def sql_over_marts(
    spark: SparkSession, data_dir: str, sql: str = PRODUCTS_ABOVE_CATEGORY_AVERAGE
) -> DataFrame:
    """Query the registered tables; by default, find products above category average revenue."""
    _publish(spark, data_dir)
    return cast_decimals_to_double(catalog.run_query(spark, sql))


def dictionary_validation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate silver rows against the data dictionary and write the violations to ``path``."""
    data = DataFolder(spark, data_dir)
    violations = Table(
        spark, path or f"{create_workspace(spark, 'dictionary')}/violations"
    )
    sales = data.sales("payment_method")
    products = data.products("product_id")
    return dictionary.validate(sales, data.stores(), products, violations)


def _publish(spark: SparkSession, data_dir: str) -> None:
    lake = create_scratch_lakehouse(spark)
    store_silver(DataFolder(spark, data_dir), lake)
    rebuild_marts(lake)
    catalog.register_catalog(lake)
