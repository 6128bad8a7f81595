"""Recommend products that a store doesn't sell yet, ranked by expected revenue in that store.

A product's expected revenue in a store is its chain-wide revenue times the store's share of the
chain's sales in that category. For a store with few sales in the category, that share is shrunk
toward its overall share. A store with no sales falls back to the average for its format.

The product ranking within a category is therefore the same for every store. A store's exact top N
is among its highest-ranked unstocked products in each category, which avoids a cross join of
stores and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.assortment import aggregate_store_product_sales
from tillhouse.marts.revenue import revenue_desc_order
from tillhouse.operators.joins import force_shuffle_join
from tillhouse.operators.ranking import number_rows, top_n_per_group
from tillhouse.runtime import checkpoint, materialise

# Sales count at which a store's own category affinity has the same weight as the chain-wide prior.
_PRIOR_SALES = 10


def recommend_assortment(
    sales: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by expected revenue that each known store has not sold."""
    store_product_sales = materialise(
        aggregate_store_product_sales(sales, stores, products).drop("units_sold")
    )
    product_totals = store_product_sales.groupBy("product_id").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("transactions").alias("transactions"),
        F.count("*").alias("selling_stores"),
    )
    catalogue = products.select("product_id", "category").join(
        product_totals, "product_id", "left"
    )
    ranked = number_rows(
        catalogue.fillna(0), [F.asc("category"), *revenue_desc_order("product_id")]
    )
    product_ranks = materialise(ranked.withColumnRenamed("sort_position", "place"))
    shares = materialise(
        _compute_category_shares(store_product_sales, product_ranks, stores)
    )
    stocked = store_product_sales.join(
        product_ranks.select("product_id", "place"), "product_id"
    )
    candidate_ranks = _find_top_unstocked_ranks(
        stocked.select("store_id", "category", "place"), shares, top_n
    )

    candidates = candidate_ranks.join(product_ranks, "place").alias("offered")
    join_condition = F.expr(
        "offered.store_id = own.store_id AND offered.category <=> own.category"
    )
    scored = candidates.join(shares.alias("own"), join_condition).select(
        "offered.store_id",
        "product_id",
        "offered.category",
        "selling_stores",
        (F.col("total_revenue") * F.col("share")).alias("expected_revenue"),
    )
    order = [F.desc("expected_revenue"), F.asc("product_id")]
    top_products = top_n_per_group(scored, ["store_id"], order, top_n)
    return top_products.join(
        products.select("product_id", "product_name"), "product_id"
    ).select(
        "store_id",
        "sort_position",
        "product_id",
        "product_name",
        "category",
        "expected_revenue",
        "selling_stores",
    )


def _compute_category_shares(
    store_product_sales: DataFrame, product_ranks: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the smoothed ``share`` per store and category, with the category's first rank."""
    # Wrap the category in a struct to make the join key null-safe.
    category_key = F.struct("category").alias("section")
    category_totals = product_ranks.groupBy(category_key).agg(
        F.sum("transactions").alias("category_sales"),
        F.min("place").alias("first_place"),
    )
    sales_counts = checkpoint(
        store_product_sales.groupBy("store_id", "format", category_key).agg(
            F.sum("transactions").alias("observed")
        )
    )
    store_totals = sales_counts.groupBy("store_id").agg(
        F.sum("observed").alias("store_sales")
    )
    format_totals = sales_counts.groupBy("format").agg(
        F.sum("observed").alias("format_sales"),
        F.count_distinct("store_id").alias("peers"),
    )
    format_category_totals = sales_counts.groupBy("format", "section").agg(
        F.sum("observed").alias("in_format")
    )
    chain_sales, num_active_stores = sales_counts.agg(
        F.sum("observed"), F.count_distinct("store_id")
    ).first()

    def impute_sales(store_col: str, format_col: str, chain_total: Column) -> Column:
        return (
            F.when(F.isnotnull("store_sales"), F.zeroifnull(store_col))
            .when(F.isnotnull("peers"), F.zeroifnull(format_col) / F.col("peers"))
            .otherwise(chain_total / max(num_active_stores, 1))
        )

    store_sales = impute_sales("store_sales", "format_sales", F.lit(chain_sales or 0))
    observed = impute_sales("observed", "in_format", F.col("category_sales"))
    overall_share = store_sales / (chain_sales or 1)
    affinity = (observed + _PRIOR_SALES) / (
        overall_share * F.col("category_sales") + _PRIOR_SALES
    )

    indexed_stores = number_rows(
        stores.select("store_id", "format"), [F.asc("store_id")]
    )
    store_stats = indexed_stores.join(store_totals, "store_id", "left").join(
        format_totals, "format", "left"
    )
    store_index = F.explode(F.sequence(F.lit(0), F.lit(indexed_stores.count())))
    return (
        category_totals.withColumn("sort_position", store_index)
        .join(store_stats, "sort_position")
        .join(sales_counts.drop("format"), ["store_id", "section"], "left")
        .join(format_category_totals, ["format", "section"], "left")
        .withColumn("share", overall_share * affinity)
        .select("store_id", "section.category", "first_place", "share")
    )


def _find_top_unstocked_ranks(
    stocked: DataFrame, shares: DataFrame, top_n: int
) -> DataFrame:
    """Return unstocked ranks per store, including the first ``top_n`` in each category.

    A gap of unstocked ranks starts at a category's first rank or just after a stocked rank. The
    first ``top_n`` unstocked ranks lie in the first ``top_n`` gaps, within ``top_n`` of a gap's
    start.
    """
    join_keys = ["store_id", "place"]
    stocked_ranks = force_shuffle_join(stocked)
    gap_starts = (
        stocked.withColumn("place", F.col("place") + 1)
        .union(shares.select("store_id", "category", "first_place"))
        .join(stocked_ranks, join_keys, "left_anti")
    )
    top_gaps = top_n_per_group(
        gap_starts, ["store_id", "category"], [F.asc("place")], top_n
    )
    ranks = F.explode(F.sequence("place", F.col("place") + top_n - 1)).alias("place")
    return (
        top_gaps.select("store_id", ranks)
        .distinct()
        .join(stocked_ranks, join_keys, "left_anti")
    )
