"""A self-service mart with subtotals for every combination of year, format and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null
from tillhouse.marts.revenue import aggregate_sales, with_category
from tillhouse.operators.joins import lookup

DIMENSIONS = ("year", "format", "category")


def build_revenue_cube(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, transactions, units and distinct products at all eight grains.

    ``grouped_by`` identifies the grain, which distinguishes subtotals from null dimension values.
    The cube runs on per-product aggregates rather than individual sales. Each product has one
    category, so flagging one of its rows per year, per format and overall reduces the exact
    distinct count to a sum.
    """
    with_format = lookup(sales, stores.select("store_id", "format"), "store_id")
    per_product = with_category(
        aggregate_sales(with_format, "product_id", "year", "format"), products
    )
    flagged = per_product.withColumns(
        {
            "in_year": _distinct_product_flag("year"),
            "in_format": _distinct_product_flag("format"),
            "overall": _distinct_product_flag(),
        }
    )
    grouped_by = {name: F.grouping(name) == 0 for name in DIMENSIONS}
    grain = F.concat_ws(
        ",", *(F.when(is_grouped, name) for name, is_grouped in grouped_by.items())
    )
    products_sold = (
        F.when(grouped_by["year"] & grouped_by["format"], F.count("product_id"))
        .when(grouped_by["year"], F.count_if("in_year"))
        .when(grouped_by["format"], F.count_if("in_format"))
        .otherwise(F.count_if("overall"))
    )
    cube = flagged.cube(*DIMENSIONS).agg(
        F.coalesce(empty_to_null(grain), F.lit("total")).alias("grouped_by"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("units_sold").alias("units_sold"),
        products_sold.alias("products_sold"),
    )
    return cube.select(
        "grouped_by",
        *DIMENSIONS,
        "total_revenue",
        "transactions",
        "units_sold",
        "products_sold",
    )


def _distinct_product_flag(*dimensions: str) -> Column:
    """Flag exactly one row per non-null product id and combination of dimension values."""
    window = Window.partitionBy("product_id", *dimensions).orderBy("year")
    return (F.row_number().over(window) == 1) & F.isnotnull("product_id")
