"""Pricing reports: list price comparison, discount cost and promotion uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import PRODUCTS
from tillhouse.functions.dates import week_start_date, week_number
from tillhouse.functions.money import ratio
from tillhouse.marts.revenue import sales_measures, with_category
from tillhouse.operators.cleaning import keep_latest, filter_valid_rows
from tillhouse.operators.joins import lookup_as_of


def join_list_prices(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compare each sale's unit price with the list price as of the start of its order date."""
    just_before_received = F.col("received_at") - F.expr("INTERVAL 1 MICROSECOND")
    effective_date = F.date_add(F.to_date(just_before_received), 1)
    product_versions = filter_valid_rows(raw_products, PRODUCTS).withColumn(
        "order_date", effective_date
    )
    list_prices = keep_latest(
        product_versions, PRODUCTS, per=["order_date"]
    ).withColumnRenamed("price_eur", "list_price_eur")
    sale_prices = sales.select(
        "transaction_id", "product_id", "order_date", "unit_price_eur"
    )
    price_gap = F.col("unit_price_eur") - F.col("list_price_eur")
    status = (
        F.when(price_gap > 0, "above")
        .when(price_gap < 0, "below")
        .when(price_gap == 0, "equal")
    )
    return lookup_as_of(
        sale_prices, list_prices, "product_id", "order_date", "list_price_eur"
    ).withColumns({"price_gap": price_gap, "price_status": status.otherwise("unknown")})


def compute_discount_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute volume, gross and net revenue, and discount cost per category and discount level."""
    priced_sales = sales.dropna(subset=["unit_price_eur", "quantity"])
    product_totals = (
        priced_sales.filter(F.col("discount_pct").between(0, 1))
        .groupBy("product_id", "discount_pct")
        .agg(
            *sales_measures(),
            F.sum(F.col("unit_price_eur") * F.col("quantity")).alias("gross"),
        )
    )
    return (
        with_category(product_totals, products)
        .groupBy("category", "discount_pct")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("units_sold").alias("units_sold"),
            ratio(F.sum("units_sold"), F.sum("transactions")).alias("units_per_sale"),
            F.sum("gross").alias("gross_revenue"),
            F.sum("total_revenue").alias("net_revenue"),
            F.sum(F.col("gross") - F.col("total_revenue")).alias("discount_given"),
        )
    )


def filter_demand_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with an order date, a product and a positive quantity, and add ``week``."""
    demand_sales = sales.dropna(subset=["order_date", "product_id"]).filter(
        F.col("quantity") > 0
    )
    return demand_sales.withColumn("week", week_number(F.col("order_date")))


def compute_promotion_uplift(sales: DataFrame) -> DataFrame:
    """Compute each promotion's uplift in weekly units over the product's non-promoted weeks.

    A promotion is a run of consecutive weeks in which most of a product's sales were discounted.
    """
    mostly_discounted = F.count_if(F.col("discount_pct") > 0) * 2 > F.count("*")
    weekly_sales = (
        filter_demand_sales(sales)
        .groupBy("product_id", "week")
        .agg(*sales_measures(), mostly_discounted.alias("promoted"))
    )
    product_window = Window.partitionBy("product_id")
    is_promoted = F.col("promoted")
    # Gaps and islands: the week minus the running count of promoted weeks is constant in a run.
    run_id = F.col("week") - F.count(F.when(is_promoted, 1)).over(
        product_window.orderBy("week")
    )
    baseline_units = F.avg(F.when(~is_promoted, F.col("units_sold"))).over(
        product_window
    )
    return (
        weekly_sales.withColumns({"run": run_id, "regular": baseline_units})
        .filter(is_promoted)
        .groupBy("product_id", "run")
        .agg(
            week_start_date(F.min("week")).alias("first_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("total_revenue").alias("total_revenue"),
            F.max("regular").alias("regular_weekly_units"),
            (F.avg("units_sold") / F.max("regular")).alias("uplift"),
        )
        .drop("run")
    )
