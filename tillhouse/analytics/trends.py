"""Revenue trends over time.

Sales are aggregated by day, month or year before any window function runs, so window partition
size is bounded by the number of periods, regardless of a store's or category's sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_parts
from tillhouse.functions.money import ratio, sum_where
from tillhouse.marts.revenue import aggregate_sales, with_category
from tillhouse.operators.series import fill_gaps
from tillhouse.runtime import checkpoint


def compute_store_daily_trend(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute daily revenue per known store, with rolling 7-day, 28-day and year-to-date totals."""
    daily_revenue = (
        sales.dropna(subset="order_date")
        .groupBy("store_id", "order_date")
        .agg(F.sum("revenue_eur").alias("revenue"))
        .join(stores, "store_id", "left_semi")
    )
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    store_year_window = Window.partitionBy("store_id", F.year("order_date")).orderBy(
        "order_date"
    )

    def running_total(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window.rowsBetween(Window.unboundedPreceding, 0))

    def rolling_total(days: int) -> Column:
        return F.col("to_date") - F.lag("to_date", days, 0).over(store_window)

    filled_df = fill_gaps(daily_revenue, ["store_id"], "order_date", "revenue")
    return filled_df.withColumn("to_date", running_total(store_window)).select(
        *filled_df.columns,
        rolling_total(7).alias("revenue_7d"),
        rolling_total(28).alias("revenue_28d"),
        running_total(store_year_window).alias("revenue_ytd"),
    )


def compute_like_for_like_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-on-year growth by format and month, for stores with sales in both months."""
    store_month_window = Window.partitionBy("store_id", "month").orderBy("year")
    comparable_df = (
        aggregate_sales(sales.dropna(subset="year"), "store_id", "year", "month")
        .withColumn(
            "prior",
            F.max("total_revenue").over(store_month_window.rangeBetween(-1, -1)),
        )
        .filter(F.isnotnull("prior"))
        .join(stores, "store_id")
    )
    return comparable_df.groupBy("format", "year", "month").agg(
        F.count("*").alias("comparable_stores"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("prior").alias("prior_revenue"),
        _growth_rate(F.sum("total_revenue"), F.sum("prior")).alias("growth"),
    )


def compute_category_month_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-on-month and year-on-year growth."""
    period = month_number(F.col("order_date")).alias("period")
    product_revenue = aggregate_sales(
        sales.dropna(subset="order_date"), "product_id", period
    )
    monthly_revenue = checkpoint(
        with_category(product_revenue, products)
        .groupBy("category", "period")
        .agg(F.sum("total_revenue").alias("revenue"))
    )
    start, end = (
        monthly_revenue.agg(agg_fn("period")).scalar() for agg_fn in (F.min, F.max)
    )
    category_window = Window.partitionBy("category").orderBy("period")
    revenue = F.col("revenue")
    return (
        fill_gaps(monthly_revenue, ["category"], "period", "revenue", start, end)
        .withColumns(month_parts(F.col("period")))
        .select(
            "category",
            "year",
            "month",
            "revenue",
            _growth_rate(revenue, F.lag(revenue, 1).over(category_window)).alias(
                "month_growth"
            ),
            _growth_rate(revenue, F.lag(revenue, 12).over(category_window)).alias(
                "year_growth"
            ),
        )
    )


def compute_price_volume_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Split yearly revenue change per category into volume, price, new and lost product effects."""
    valid_sales = sales.dropna(subset=["year", "product_id"]).filter(
        F.col("quantity") > 0
    )
    yearly_sales = with_category(
        aggregate_sales(valid_sales, "product_id", "year"), products
    )
    # Emit each product-year twice: as the current year and as the next year's baseline.
    year_offset = F.col("age")
    year_pairs = (
        yearly_sales.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy("product_id", "category", (F.col("year") + year_offset).alias("year"))
        .agg(
            F.max(F.when(year_offset == 0, F.col("total_revenue"))).alias("now"),
            F.max(F.when(year_offset == 0, F.col("units_sold"))).alias("units_now"),
            F.max(F.when(year_offset == 1, F.col("total_revenue"))).alias("then"),
            F.max(F.when(year_offset == 1, F.col("units_sold"))).alias("units_then"),
        )
    )
    revenue, prev_revenue, units, prev_units = map(
        F.col, ("now", "then", "units_now", "units_then")
    )
    price = ratio(revenue, units)
    prev_price = ratio(prev_revenue, prev_units)
    sold_in_both_years = revenue.isNotNull() & prev_revenue.isNotNull()
    bridge = year_pairs.groupBy("category", "year").agg(
        sum_where(prev_revenue.isNotNull(), prev_revenue).alias("prior_revenue"),
        sum_where(revenue.isNotNull(), revenue).alias("revenue"),
        sum_where(sold_in_both_years, (units - prev_units) * prev_price).alias(
            "volume_effect"
        ),
        sum_where(sold_in_both_years, (price - prev_price) * units).alias(
            "price_effect"
        ),
        sum_where(prev_revenue.isNull(), revenue).alias("new_revenue"),
        sum_where(revenue.isNull(), prev_revenue).alias("lost_revenue"),
        F.count(revenue).alias("sold_now"),
        F.count(prev_revenue).alias("sold_then"),
    )
    by_year = Window.partitionBy("year")
    is_comparable = (F.max("sold_now").over(by_year) > 0) & (
        F.max("sold_then").over(by_year) > 0
    )
    comparable_years = bridge.withColumn("traded", is_comparable).filter("traded")
    return comparable_years.drop("sold_now", "sold_then", "traded")


def _growth_rate(current: Column, previous: Column) -> Column:
    return ratio(current - previous, previous)
