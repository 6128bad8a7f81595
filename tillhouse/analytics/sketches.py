"""Approximate aggregates from bounded-size sketches, for when exact ones would shuffle too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup

# 2 ** 13 registers: at most 8 KiB per sketch, and a standard error of about 1.1 percent.
_REGISTER_BITS = 13

# A quantile's rank error is at most 1 / 2000 of the group size.
_QUANTILE_ACCURACY = 2000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products bounds each count's error to 0.045 percent of the month's sales. A
# 0.45 percent threshold then keeps every product with at least 0.5 percent, and none under 0.4.
_MAX_TRACKED_PRODUCTS = 6000
BEST_SELLER_SHARE = 0.0045
# Merge sketches in groups of this size, so no single task receives every partition's sketch.
_SKETCHES_PER_MERGE = 256


def product_summaries(sales: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of products per store and month."""
    complete_sales = sales.dropna(subset=["store_id", "product_id", "order_date"])
    return complete_sales.groupBy("store_id", "year", "month").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg("product_id", _REGISTER_BITS).alias("products"),
    )


def products_sold(summaries: DataFrame) -> DataFrame:
    """Estimate distinct products per store-month, store, month and overall from sketches alone."""
    keys = ["store_id", "year", "month"]
    by_store = F.grouping("store_id") == 0
    by_month = F.grouping("month") == 0
    grain = (
        F.when(by_store & by_month, "store_month")
        .when(by_store, "store")
        .when(by_month, "month")
        .otherwise("total")
    )
    estimates = summaries.groupingSets(
        [keys, ["store_id"], ["year", "month"], []], *keys
    ).agg(
        grain.alias("grain"),
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products_estimate"),
    )
    return estimates.select("grain", *keys, "transactions", "products_estimate")


def estimate_ticket_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts per category and month."""
    keys = ["category", "year", "month"]
    probabilities = list(TICKET_QUANTILES.values())
    summaries = (
        lookup(sales, products.select("product_id", "category"), "product_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("transactions"),
            F.percentile_approx("revenue_eur", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    quantiles = (
        F.col("amounts")[index].alias(name)
        for index, name in enumerate(TICKET_QUANTILES)
    )
    return summaries.select(*keys, "transactions", *quantiles)


def estimate_best_sellers(sales: DataFrame) -> DataFrame:
    """Find products with about 0.5 percent or more of a month's sales, using top-k sketches."""
    max_tracked = F.lit(_MAX_TRACKED_PRODUCTS)
    top_k = F.lit(math.ceil(1 / BEST_SELLER_SHARE))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    monthly_top_products = (
        sales.dropna(subset=["order_date", "product_id"])
        .withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("year", "month", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("transactions"))
        .groupBy("year", "month")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "frequent"
            ),
            F.sum("transactions").alias("month_transactions"),
        )
    )
    frequent_items = F.inline("frequent").alias("product_id", "transactions_estimate")
    return monthly_top_products.select(
        "year", "month", frequent_items, "month_transactions"
    ).filter(
        F.col("transactions_estimate")
        >= F.col("month_transactions") * BEST_SELLER_SHARE
    )
