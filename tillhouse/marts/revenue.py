"""Revenue marts by store, category, month and product.

Sales are aggregated by foreign key before the dimension join. Dimension keys are unique, so this
is equivalent to joining first, but only one row per store or product is joined and partial
aggregation handles key skew. Sales with an unmatched or null id are retained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import PRODUCTS, STORES
from tillhouse.functions.money import MONEY_TOTAL, mean_amount
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows


def enrich_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich sales with store and product attributes, which are null for unmatched keys.

    Products are joined first because that dimension can grow too large to broadcast. Any resulting
    shuffle then happens before the store string columns widen the sales rows.
    """
    enriched = join_stores(join_products(sales, products), stores)
    return enriched.select(*sales.columns, *STORES.attributes, *PRODUCTS.attributes)


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store attributes onto sales."""
    return lookup(sales, stores.select(*STORES.columns), "store_id")


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product attributes onto sales."""
    return lookup(sales, products.select(*PRODUCTS.columns), "product_id")


def sales_measures() -> list[Column]:
    """Return aggregate expressions for ``total_revenue``, ``transactions`` and ``units_sold``."""
    return [
        F.sum("revenue_eur").alias("total_revenue"),
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
    ]


def aggregate_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Group sales by ``keys`` and compute :func:`sales_measures`."""
    return sales.groupBy(*keys).agg(*sales_measures())


def with_category(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` to per-product totals; it is null for unmatched products."""
    return totals.join(products.select("product_id", "category"), "product_id", "left")


def average_ticket() -> Column:
    """Return the average transaction amount for an aggregated row, rounded to cents."""
    return mean_amount(F.col("total_revenue"), F.col("transactions")).alias(
        "avg_ticket"
    )


def build_store_mart(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue, transactions and average ticket for each store id with sales."""
    store_cols = ["store_id", "store_name", "city", "format"]
    enriched = store_totals.join(stores, "store_id", "left")
    return enriched.select(
        *store_cols, "total_revenue", "transactions", average_ticket()
    )


def build_category_mart(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, units and distinct products sold per category (null if unmatched)."""
    categorised = with_category(product_totals, products)
    return categorised.groupBy("category").agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.count("product_id").alias("products_sold"),
    )


def build_month_mart(month_totals: DataFrame) -> DataFrame:
    """Return revenue and transactions per month; undated sales have a null year and month."""
    return month_totals.select("year", "month", "total_revenue", "transactions")


def build_product_mart(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and units for each product id with sales."""
    return product_totals.join(products, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "price_eur",
        "total_revenue",
        "units_sold",
    )


def revenue_desc_order(key: str) -> list[Column]:
    """Return sort expressions for descending revenue, breaking ties by ``key`` with nulls last."""
    return [F.desc("total_revenue"), F.asc_nulls_last(key)]


def sort_by_revenue(mart: DataFrame, key: str) -> DataFrame:
    """Add a ``sort_position`` row number, ordered by descending revenue."""
    return number_rows(mart, revenue_desc_order(key))


def sort_chronological(months: DataFrame) -> DataFrame:
    """Add a chronological ``sort_position`` row number, with nulls first.

    The unpartitioned window is safe because there is only one row per month.
    """
    position = F.row_number().over(Window.orderBy("year", "month"))
    return months.withColumn("sort_position", position.cast("long"))
