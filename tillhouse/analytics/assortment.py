"""Assortment reports: ABC classes, private-label share, gaps, dormant products and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio, sum_where
from tillhouse.functions.text import empty_to_null, normalise_name
from tillhouse.marts.revenue import revenue_desc_order, aggregate_sales
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import broadcast_if_small, lookup, force_shuffle_join
from tillhouse.operators.near_text import find_one_edit_links
from tillhouse.operators.ranking import running_sum, with_running_aggregates
from tillhouse.runtime import checkpoint, materialise

# A product qualifies for a class if higher-ranked products make up less than this percentage
# of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def classify_products_abc(sales: DataFrame) -> DataFrame:
    """Classify each sold product as A, B or C by cumulative share of total revenue."""
    revenue = F.col("total_revenue")
    preceding_revenue = F.col("revenue_before")
    product_totals = checkpoint(
        aggregate_sales(sales.dropna(subset="product_id"), "product_id").select(
            "product_id", revenue
        )
    )
    grand_total = product_totals.agg(F.sum(revenue)).scalar()
    ranked_products = with_running_aggregates(
        product_totals,
        revenue_desc_order("product_id"),
        revenue_before=running_sum(revenue),
        products_before=running_sum(F.lit(1)),
    )
    abc_class = (
        F.when(preceding_revenue * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_products.select(
        "product_id",
        revenue,
        (F.col("products_before") + 1).alias("sort_position"),
        ratio(preceding_revenue + revenue, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_private_label_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue by brand type and the private-label share per category and month."""
    is_private_label = F.col("is_private_label")
    revenue = F.col("total_revenue")
    private_revenue = sum_where(is_private_label, revenue)
    branded_revenue = sum_where(~is_private_label, revenue)
    return (
        aggregate_sales(sales, "product_id", "year", "month")
        .join(products, "product_id", "left")
        .groupBy("category", "year", "month")
        .agg(
            private_revenue.alias("private_revenue"),
            branded_revenue.alias("branded_revenue"),
            sum_where(is_private_label.isNull(), revenue).alias("unknown_revenue"),
            ratio(private_revenue, private_revenue + branded_revenue).alias(
                "private_share"
            ),
        )
    )


def find_dormant_products(
    sales: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Find products never sold, or last sold over ``idle_days`` before the latest order date."""
    product_sales = checkpoint(
        sales.dropna(subset="order_date")
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sale_date"),
            F.sum("revenue_eur").alias("revenue"),
        )
    )
    days_since_sale = F.datediff(
        product_sales.agg(F.max("last_sale_date")).scalar(), "last_sale_date"
    )
    candidates = products.join(product_sales, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.when(F.isnull("last_sale_date"), "never_sold")
        .otherwise("stopped")
        .alias("status"),
        "last_sale_date",
        days_since_sale.alias("days_idle"),
        F.coalesce("revenue", F.lit(0)).alias("total_revenue"),
    )
    return candidates.filter(
        F.isnull("last_sale_date") | (F.col("days_idle") > idle_days)
    )


def aggregate_store_product_sales(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales per known store and known product, adding ``format`` and ``category``."""
    totals = aggregate_sales(sales, "store_id", "product_id")
    known_store_totals = lookup(
        totals, stores.select("store_id", "format"), "store_id", "inner"
    )
    return known_store_totals.join(
        products.select("product_id", "category"), "product_id"
    )


def find_assortment_gaps(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find products a store has never sold but at least half the stores of its format have.

    Only these popular products are joined to the format's stores, so there are at most twice as
    many candidates as store-product pairs with sales.
    """
    totals = aggregate_store_product_sales(
        sales, stores.dropna(subset="format"), products
    )
    sold_pairs = materialise(
        totals.select("store_id", "product_id", "format", "total_revenue")
    )
    active_stores = checkpoint(sold_pairs.select("format", "store_id").distinct())
    store_counts = active_stores.groupBy("format").agg(
        F.count("*").alias("format_stores")
    )
    popular_products = (
        sold_pairs.groupBy("format", "product_id")
        .agg(
            F.count("*").alias("selling_stores"),
            ratio(F.sum("total_revenue"), F.count("*")).alias(
                "revenue_per_selling_store"
            ),
        )
        .join(broadcast_if_small(store_counts), "format")
        .filter(F.col("selling_stores") * 2 >= F.col("format_stores"))
    )
    candidate_pairs = popular_products.join(broadcast_if_small(active_stores), "format")
    gaps = candidate_pairs.join(
        force_shuffle_join(sold_pairs), ["store_id", "product_id"], "left_anti"
    )
    return gaps.select(
        "store_id",
        "product_id",
        "format",
        "selling_stores",
        "format_stores",
        "revenue_per_selling_store",
    )


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Group products of equal category and weight whose names link transitively by single edits.

    Products with the same normalised name are deduplicated into one listing first, so any number
    of exact duplicates adds one node to the graph and no edges.
    """
    blocking_keys = ["category", "weight_gram"]
    normalised_products = products.withColumn(
        "name", empty_to_null(normalise_name(F.col("product_name")))
    )
    product_listings = normalised_products.dropna(
        subset=[*blocking_keys, "name"]
    ).select(
        "product_id", "product_name", F.struct(*blocking_keys, "name").alias("listing")
    )
    nodes = materialise(
        product_listings.groupBy("listing").agg(
            F.min("product_id").alias("node"), F.count("*").alias("products")
        )
    )
    edges = find_one_edit_links(
        nodes.select("node", "listing.*"), "node", "name", blocking_keys
    )
    listing_groups = nodes.join(connected_components(edges), "node", "left").select(
        "listing", "products", F.coalesce("component", "node").alias("group_id")
    )
    group_sizes = listing_groups.groupBy("group_id").agg(
        F.sum("products").alias("group_size")
    )
    duplicates = lookup(
        listing_groups, group_sizes.filter(F.col("group_size") > 1), "group_id", "inner"
    )
    return lookup(product_listings, duplicates, "listing", "inner").select(
        "product_id", "product_name", "group_id", "group_size"
    )
