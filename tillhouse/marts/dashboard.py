"""Dashboard metrics, each computed from a single gold mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import mean_amount, ratio
from tillhouse.marts.revenue import revenue_desc_order, sort_chronological
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import checkpoint

# Maps product mart columns to their dashboard labels.
PRODUCT_LABELS = {
    "product_name": "product",
    "category": "category",
    "price_eur": "price",
    "total_revenue": "revenue",
    "units_sold": "sold",
}


def build_kpi_summary(store_mart: DataFrame) -> DataFrame:
    """Return the headline KPIs as a single row.

    ``mean_store_avg_ticket`` weights stores equally; ``avg_ticket`` weights sales equally.
    """
    revenue = F.coalesce(F.sum("total_revenue"), F.lit(0))
    transactions = F.coalesce(F.sum("transactions"), F.lit(0))
    return store_mart.agg(
        revenue.alias("total_revenue"),
        transactions.alias("transactions"),
        F.count("*").alias("stores"),
        mean_amount(F.sum("avg_ticket"), F.count("*")).alias("mean_store_avg_ticket"),
        mean_amount(revenue, transactions).alias("avg_ticket"),
    )


def compute_category_share(category_mart: DataFrame) -> DataFrame:
    """Compute each category's share of total revenue."""
    revenue = checkpoint(category_mart.select("category", "total_revenue"))
    grand_total = revenue.agg(F.sum("total_revenue")).scalar()
    return revenue.withColumn("share", ratio(F.col("total_revenue"), grand_total))


def build_monthly_series(month_mart: DataFrame) -> DataFrame:
    """Return revenue by year and two-digit month in chronological order, excluding undated sales."""
    months = sort_chronological(month_mart.dropna(subset=["year", "month"]))
    period = month_label(F.col("month")).alias("period")
    return months.select("year", period, "total_revenue", "sort_position")


def rank_stores(store_mart: DataFrame) -> DataFrame:
    """Rank stores by ascending revenue, the plotting order of a horizontal bar chart."""
    stores = store_mart.select("store_id", "store_name", "total_revenue")
    return number_rows(stores, [F.asc("total_revenue"), F.asc_nulls_last("store_id")])


def label_products(product_mart: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, followed by the product columns renamed to their dashboard labels."""
    return product_mart.select(*extra_cols, *PRODUCT_LABELS).withColumnsRenamed(
        PRODUCT_LABELS
    )


def top_products(product_mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue. Each partition emits at most ``n`` rows."""
    order = revenue_desc_order("product_id")
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    top_n = product_mart.orderBy(*order).limit(n).withColumn("sort_position", position)
    return label_products(top_n, "sort_position")
