"""Silver to gold: rebuild the four marts in full or update them incrementally.

A single pass over the sales computes running totals per store, month and product. These are
stored alongside the marts, which are derived from them. Because the totals are additive, a batch
of changes can update them without rescanning historical sales.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import PRODUCTS, SALES, STORES
from tillhouse.functions.dates import year_month_label
from tillhouse.functions.money import MONEY_TOTAL
from tillhouse.marts import revenue
from tillhouse.operators.changes import INSERTED, change_sign, signed_amount
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import MARTS, Lakehouse
from tillhouse.runtime import run_concurrently

_RUNNING_TOTALS = "running_totals"
_GRAINS = {"store": ["store_id"], "month": ["year", "month"], "product": ["product_id"]}
_KEYS = [key for keys in _GRAINS.values() for key in keys]
_CONTROL_TOTALS = {
    "total_revenue": MONEY_TOTAL,
    "transactions": "long",
    "units_sold": "long",
}


def build_gold(lake: Lakehouse) -> DataFrame:
    """Rebuild the four marts from the stored silver tables and return their control totals."""
    rebuild_marts(lake)
    return compute_control_totals(lake)


def rebuild_marts(lake: Lakehouse) -> None:
    """Rebuild the running totals and the four marts from all silver sales."""
    sales_df = lake.silver(SALES).read().withColumn("action", F.lit(INSERTED))
    _write_running_totals(lake, _totals(sales_df))
    publish_marts(lake)


def is_current(lake: Lakehouse) -> bool:
    """Return whether the running totals reflect the current version of the silver sales table."""
    source_version = lake.gold(_RUNNING_TOTALS).properties().get("sales_version")
    return source_version is not None and source_version == lake.silver(
        SALES
    ).properties().get("version")


def update_gold(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Incrementally update the four marts with the sales changes since gold was last current."""
    combined_df = lake.gold(_RUNNING_TOTALS).read().unionByName(_totals(changes_df))
    totals_df = combined_df.groupBy("grain", *_KEYS).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        *(
            F.sum(name).alias(name)
            for name in ("transactions", "units", "sales_with_units")
        ),
    )
    _write_running_totals(lake, totals_df.filter(F.col("transactions") > 0))
    publish_marts(lake)


def sync_gold(lake: Lakehouse, was_current: bool, changes_df: DataFrame) -> None:
    """Apply silver sales changes to gold, or rebuild it if it was already stale before them."""
    if was_current:
        update_gold(lake, changes_df)
    else:
        rebuild_marts(lake)


def publish_marts(lake: Lakehouse) -> None:
    """Overwrite the four marts using the running totals and the current stores and products."""
    units_sold = F.when(F.col("sales_with_units") > 0, F.col("units"))
    totals_df = lake.gold(_RUNNING_TOTALS).read().withColumn("units_sold", units_sold)
    totals_by_grain = {
        grain: totals_df.filter(F.col("grain") == grain) for grain in _GRAINS
    }
    stores_df = lake.silver(STORES).read()
    products_df = lake.silver(PRODUCTS).read()
    marts = {
        "revenue_by_store": revenue.build_store_mart(
            totals_by_grain["store"], stores_df
        ),
        "revenue_by_category": revenue.build_category_mart(
            totals_by_grain["product"], products_df
        ),
        "revenue_by_month": revenue.build_month_mart(totals_by_grain["month"]),
        "revenue_by_product": revenue.build_product_mart(
            totals_by_grain["product"], products_df
        ),
    }
    run_concurrently(
        lake.spark, lambda name: lake.gold(name).overwrite(marts[name]), marts
    )


def compute_control_totals(lake: Lakehouse) -> DataFrame:
    """Return the row count and column sums of each stored mart; null for missing columns."""

    def summarise_mart(mart: str) -> DataFrame:
        mart_df = lake.gold(mart).read()
        sums = [
            (F.sum(name) if name in mart_df.columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in _CONTROL_TOTALS.items()
        ]
        return mart_df.agg(
            F.lit(mart).alias("mart"), F.count("*").alias("row_count"), *sums
        )

    return union_all(summarise_mart(mart) for mart in MARTS)


def read_revenue_per_group(lake: Lakehouse) -> DataFrame:
    """Read the revenue of all four stored marts, keyed by ``mart`` and ``group_key``."""
    marts_df = union_marts({mart: lake.gold(mart).read() for mart in MARTS})
    return marts_df.select("mart", "group_key", "total_revenue")


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given marts, keyed by ``mart`` and ``group_key``; missing columns are null."""
    group_keys = {
        "revenue_by_store": F.col("store_id"),
        "revenue_by_category": F.col("category"),
        "revenue_by_month": year_month_label(F.col("year"), F.col("month")),
        "revenue_by_product": F.col("product_id"),
    }
    keyed_dfs = (
        df.withColumns({"mart": F.lit(mart), "group_key": group_keys[mart]})
        for mart, df in marts.items()
    )
    label = F.coalesce("store_name", "product_name").alias("label")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), keyed_dfs
    )
    return combined_df.select("mart", "group_key", label, "price_eur", *_CONTROL_TOTALS)


def with_previous_revenue(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add the revenue of an earlier :func:`read_revenue_per_group` result; null for new groups."""
    renamed_df = previous_df.select("mart", "group_key", "total_revenue").toDF(
        "previous_mart", "previous_key", "previous_revenue"
    )
    same_mart = F.col("mart") == F.col("previous_mart")
    same_key = F.col("group_key").eqNullSafe(F.col("previous_key"))
    return current_df.join(renamed_df, same_mart & same_key, "left").drop(
        "previous_mart", "previous_key"
    )


def _totals(changes_df: DataFrame) -> DataFrame:
    """Aggregate changes into signed deltas for the totals at all three grains."""
    grain = F.coalesce(
        *(F.when(F.grouping(keys[0]) == 0, name) for name, keys in _GRAINS.items())
    )
    return changes_df.groupingSets(list(_GRAINS.values()), *_KEYS).agg(
        grain.alias("grain"),
        F.sum(signed_amount(F.col("revenue_eur"))).alias("total_revenue"),
        F.sum(change_sign()).alias("transactions"),
        F.sum(signed_amount(F.col("quantity").cast("long"))).alias("units"),
        F.sum(F.when(F.isnotnull("quantity"), change_sign())).alias("sales_with_units"),
    )


def _write_running_totals(lake: Lakehouse, totals_df: DataFrame) -> None:
    sales_version = lake.silver(SALES).properties().get("version")
    lake.gold(_RUNNING_TOTALS).overwrite(totals_df, sales_version=sales_version)
