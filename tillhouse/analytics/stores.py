"""Store performance metrics and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENT_METHODS
from tillhouse.functions.money import ratio, sum_where
from tillhouse.functions.text import lower_ascii, trim_ascii
from tillhouse.marts.revenue import sales_measures, aggregate_sales
from tillhouse.operators.quantiles import compute_distribution, percentile
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.similarity import compute_cosine_similarities

TICKET_PERCENTILES = (25, 50, 75, 99)


def compute_space_productivity(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's yearly revenue per square metre, ranked within its format."""
    revenue = F.col("total_revenue")
    area = F.col("floor_area_m2")
    yearly_sales = aggregate_sales(sales.dropna(subset="year"), "store_id", "year")
    peer_window = Window.partitionBy("year", "format")
    # Sort by whole cents per square metre, then by the fraction to 28 places, to avoid false ties.
    cents = (revenue * 100).cast("decimal(22,0)")
    exact_order = [
        F.call_function("div", cents, area).desc(),
        ((cents % area).cast("decimal(38,28)") / area).desc(),
    ]
    return yearly_sales.join(stores.filter(area > 0), "store_id").select(
        "store_id",
        "year",
        "format",
        "floor_area_m2",
        "total_revenue",
        ratio(revenue, area).alias("revenue_per_m2"),
        ratio(F.sum(revenue).over(peer_window), F.sum(area).over(peer_window)).alias(
            "peer_revenue_per_m2"
        ),
        F.rank().over(peer_window.orderBy(*exact_order)).alias("peer_rank"),
    )


def get_top_products_per_store(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's top products by revenue, with their share of the store's revenue.

    The store subtotal comes from the same aggregation and ranks first, with a null product ID. So
    only ``top_n + 1`` rows per store and partition are shuffled, and sales are scanned once.
    """
    keys = ["store_id", "product_id"]
    totals = (
        sales.dropna(subset=keys)
        .groupingSets([keys, ["store_id"]], *keys)
        .agg(*sales_measures())
    )
    sort_order = [F.desc("total_revenue"), F.asc_nulls_first("product_id")]
    store_revenue = F.max("total_revenue").over(Window.partitionBy("store_id"))
    top_products = (
        top_n_per_group(totals, ["store_id"], sort_order, top_n + 1)
        .withColumn("store_share", ratio(F.col("total_revenue"), store_revenue))
        .filter(F.col("sort_position") > 1)
        .withColumn("sort_position", F.col("sort_position") - 1)
    )
    return top_products.join(products, "product_id", "left").select(
        "store_id",
        "sort_position",
        "product_id",
        "product_name",
        "total_revenue",
        "units_sold",
        "store_share",
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Compute each store's monthly revenue by payment method and its cash share of transactions."""
    keys = ["store_id", "year", "month"]
    normalised_method = lower_ascii(trim_ascii(F.col("payment_method")))
    method = F.col("method")
    revenue_columns = [
        sum_where(method == name, F.col("total_revenue")).alias(f"{name}_revenue")
        for name in (*PAYMENT_METHODS, "other")
    ]
    cash_transactions = sum_where(method == "cash", F.col("transactions"))
    return (
        aggregate_sales(sales, *keys, "payment_method")
        .withColumn(
            "method",
            F.when(
                normalised_method.isin(*PAYMENT_METHODS), normalised_method
            ).otherwise("other"),
        )
        .groupBy(*keys)
        .agg(
            *revenue_columns,
            F.sum("transactions").alias("transactions"),
            ratio(cash_transactions, F.sum("transactions")).alias("cash_share"),
        )
    )


def compute_ticket_percentiles(sales: DataFrame) -> DataFrame:
    """Compute exact percentiles and the maximum of each store's transaction amounts."""
    distribution = compute_distribution(sales, ["store_id"], "revenue_eur")
    return distribution.groupBy("store_id").agg(
        F.sum("frequency").alias("transactions"),
        *(
            percentile("revenue_eur", percent).alias(f"p{percent}")
            for percent in TICKET_PERCENTILES
        ),
        F.max("revenue_eur").alias("max_ticket"),
    )


def find_similar_stores(
    sales: DataFrame, stores: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each known store's closest peers by cosine similarity of revenue per product."""
    revenue_vectors = (
        aggregate_sales(sales.dropna(subset="product_id"), "store_id", "product_id")
        .filter(F.col("total_revenue") > 0)
        .join(stores, "store_id", "left_semi")
    )
    similarities = compute_cosine_similarities(
        revenue_vectors, "store_id", "product_id", "total_revenue"
    )
    # Round so that ties are broken by peer ID rather than by floating-point noise.
    sort_order = [F.round("similarity", 9).desc(), F.asc("peer")]
    return top_n_per_group(similarities, ["store_id"], sort_order, top_n).select(
        "store_id",
        "sort_position",
        F.col("peer").alias("peer_store_id"),
        "similarity",
        F.col("shared").alias("shared_products"),
    )
