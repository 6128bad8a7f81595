"""Value-level checks: column profiles, key and date formats, amounts and quantities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, TEXT, Dataset
from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.keys import is_standard_key, repair_key
from tillhouse.functions.money import net_revenue
from tillhouse.functions.parsing import is_unparseable, parse_date
from tillhouse.functions.text import city_from_name, empty_to_null
from tillhouse.operators.quantiles import (
    with_cumulative_counts,
    compute_distribution,
    group_median,
)
from tillhouse.runtime import create_local_dataframe, materialise

_ONE_CENT = Decimal("0.01")


def column_profile(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each raw column: missing, unparseable and distinct counts, max length and mode.

    Values are counted first, in a single scan, so each distinct value is parsed only once.
    """
    cells = raw_df.unpivot([], dataset.columns, "column_name", "value")
    counts = cells.groupBy(
        "column_name", empty_to_null(F.col("value")).alias("value")
    ).count()
    zero_counts = create_local_dataframe(
        raw_df.sparkSession,
        [(name, None, 0) for name in dataset.columns],
        "column_name string, value string, count long",
    )
    value, count = F.col("value"), F.col("count")
    parse_failed = F.coalesce(
        *(
            F.when(F.col("column_name") == name, is_unparseable(value, dtype))
            for name, dtype in dataset.attributes.items()
            if dtype != TEXT
        )
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(F.lit(dataset.name).alias("dataset"), "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("missing"),
            F.sum(F.when(parse_failed, count).otherwise(0)).alias("unreadable"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def get_business_key_repairs(raw_sales: DataFrame) -> DataFrame:
    """Return each non-standard business key in the raw sales with its repaired value, if any."""
    repair_exprs = []
    for dataset in DATASETS:
        key = F.col(dataset.key)
        repair_struct = F.struct(
            F.lit(dataset.key).alias("column_name"),
            key.alias("raw_value"),
            repair_key(key, dataset).alias("repaired_value"),
        )
        repair_exprs.append(
            F.when((key != "") & ~is_standard_key(key, dataset), repair_struct)
        )
    return (
        raw_sales.select(F.inline(F.array(*repair_exprs)))
        .filter(F.isnotnull("column_name"))
        .groupBy("column_name", "raw_value", "repaired_value")
        .agg(F.count("*").alias("row_count"))
    )


def profile_order_dates(raw_sales: DataFrame) -> DataFrame:
    """Return each distinct raw order date with its row count and parsed date, year and month."""
    date_counts = raw_sales.groupBy(F.col("order_date").alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    parsed_dates = date_counts.withColumn("order_date", parse_date(F.col("raw_value")))
    return parsed_dates.withColumns(calendar_parts(F.col("order_date")))


def compare_store_cities(stores: DataFrame) -> DataFrame:
    """Compare each store's recorded city with the city derived from its name."""
    store_cities = stores.select(
        "store_id",
        "store_name",
        "city",
        city_from_name(F.col("store_name")).alias("derived_city"),
    )
    return store_cities.withColumn("same_city", F.col("derived_city") == F.col("city"))


def recomputed_revenue(sales: DataFrame) -> DataFrame:
    """Compare each sale's booked revenue with that computed from price, quantity and discount."""
    expected = net_revenue(
        F.col("unit_price_eur"), F.col("quantity"), F.col("discount_pct")
    )
    return sales.select(
        "transaction_id",
        "store_id",
        "product_id",
        "revenue_eur",
        expected.alias("expected_revenue"),
        (F.col("revenue_eur") - expected).alias("difference"),
    )


def net_revenue_audit(sales: DataFrame) -> DataFrame:
    """Find sales whose revenue mismatch exceeds the one-cent point-of-sale rounding tolerance."""
    return recomputed_revenue(sales).filter(F.abs("difference") > _ONE_CENT)


def unusual_quantities(
    sales: DataFrame, min_sales: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Find sales with outlier quantities, using each product's median absolute deviation (MAD).

    The median and MAD are exact and share one count per product and quantity. Only the few
    outlier combinations are joined back to the sales.
    """
    group_keys = ["product_id"]
    non_null_sales = materialise(
        sales.select("transaction_id", "product_id", "quantity", "revenue_eur").dropna()
    )
    deviations = (
        compute_distribution(non_null_sales, group_keys, "quantity")
        .filter(F.col("group_size") >= min_sales)
        .withColumn("median_quantity", group_median(group_keys, "quantity"))
        .withColumn("distance", F.abs(F.col("quantity") - F.col("median_quantity")))
    )
    outliers = (
        with_cumulative_counts(deviations, group_keys, "distance")
        .withColumn("median_deviation", group_median(group_keys, "distance"))
        .filter(
            F.col("distance")
            > mad_threshold * F.greatest("median_deviation", F.lit(1.0))
        )
        .select("product_id", "quantity", "median_quantity", "median_deviation")
    )
    return non_null_sales.join(
        materialise(outliers), ["product_id", "quantity"]
    ).select(*non_null_sales.columns, "median_quantity", "median_deviation")
