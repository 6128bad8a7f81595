"""Predefined analytics queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import assortment, pricing, sketches, stores, trends
from tillhouse.datasets import PRODUCTS
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.sampling import stratified_sample
from tillhouse.runtime import create_workspace
from tillhouse.sources.raw import DataFolder
from tillhouse.sources.tables import Table


def store_space_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per square metre, ranked within each store format."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        stores.compute_space_productivity(data.sales(), data.stores())
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        stores.get_top_products_per_store(data.sales(), data.products("product_name"))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue by payment method: card, cash, app and other."""
    return cast_decimals_to_double(
        stores.compute_payment_mix(DataFolder(spark, data_dir).sales("payment_method"))
    )


def ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of transaction amounts per store."""
    return cast_decimals_to_double(
        stores.compute_ticket_percentiles(DataFolder(spark, data_dir).sales())
    )


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's five most similar peers by product mix, as benchmarks or controls."""
    data = DataFolder(spark, data_dir)
    return stores.find_similar_stores(data.sales(), data.stores())


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with trailing and year-to-date totals."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_store_daily_trend(data.sales(), data.stores())
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-on-year growth per format and month, excluding store openings and closures."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_like_for_like_growth(data.sales(), data.stores())
    )


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with month-on-month and year-on-year growth."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_category_month_growth(data.sales(), data.products("category"))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-volume breakdown of each category's year-on-year revenue change."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_price_volume_bridge(data.sales(), data.products("category"))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's ABC class by cumulative share of total revenue."""
    return cast_decimals_to_double(
        assortment.classify_products_abc(DataFolder(spark, data_dir).sales())
    )


def private_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the private-label share of revenue per category and month."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        assortment.compute_private_label_share(data.sales(), data.products())
    )


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delisting candidates: products never sold, or not sold for over 90 days."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        assortment.find_dormant_products(data.sales(), data.products("category"))
    )


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products a store has never sold but at least half the stores of its format have."""
    data = DataFolder(spark, data_dir)
    return assortment.find_assortment_gaps(
        data.sales(), data.stores(), data.products("category")
    )


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate products with identical or near-identical names."""
    return assortment.find_duplicate_products(DataFolder(spark, data_dir).products())


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's unit price with the list price in effect on its order date."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        pricing.join_list_prices(data.sales("unit_price_eur"), data.raw(PRODUCTS))
    )


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount cost and units sold per category and discount level."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        pricing.compute_discount_cost(data.sales(), data.products("category"))
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's promotions and their uplift over its non-promoted weeks."""
    return cast_decimals_to_double(
        pricing.compute_promotion_uplift(DataFolder(spark, data_dir).sales())
    )


def approx_products_sold(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a sketch per store and month, and estimate distinct products at four grains."""
    table = Table(
        spark, path or f"{create_workspace(spark, 'sketches')}/product_summaries"
    )
    table.overwrite(
        sketches.product_summaries(DataFolder(spark, data_dir).sales("product_id"))
    )
    return sketches.products_sold(table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of transaction amounts per category and month."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        sketches.estimate_ticket_quantiles(data.sales(), data.products("category"))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequently sold products, with a bounded counting error."""
    return sketches.estimate_best_sellers(
        DataFolder(spark, data_dir).sales("product_id")
    )


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted 2 percent sample of each store's sales (minimum ten rows)."""
    sales = DataFolder(spark, data_dir).sales()
    projected_sales = sales.select(
        "transaction_id", "store_id", "product_id", "order_date", "revenue_eur"
    )
    return cast_decimals_to_double(
        stratified_sample(
            projected_sales,
            "store_id",
            "transaction_id",
            percent=2,
            least=10,
            seed=seed,
        )
    )
