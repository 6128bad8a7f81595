"""Demand models: exponential smoothing, price elasticity and forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.pricing import filter_demand_sales
from tillhouse.functions.dates import last_complete_week, week_start_date
from tillhouse.functions.money import ratio, sum_where
from tillhouse.marts.revenue import aggregate_sales, with_category
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint

FORECAST_WEEKS = 4
_WEEKS_PER_YEAR = 52
# Weights in the forecast level decay with a half-life of 13 weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 13)
# Added to a seasonal index's numerator and denominator to shrink low-volume categories toward 1.
_SEASON_PRIOR_UNITS = 40.0
# Minimum weeks of history a level needs for its seasonal index to be reliable.
_MIN_SEASON_WEEKS = 8
# A category's prices are treated as constant below this centred sum of squares of log prices.
_MIN_PRICE_VARIATION = 1e-9


def smooth_product_demand(sales: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each product's exponentially smoothed weekly units and mean absolute error.

    Weeks without sales count as 0 but are never materialised: the level decays geometrically over
    a gap, which has a closed form. Each product is one row with at most one array entry per week.
    """
    series = checkpoint(
        filter_demand_sales(sales)
        .groupBy("product_id", "week")
        .agg(F.sum("quantity").alias("units"), F.max("order_date").alias("last_day"))
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sold"),
            F.max("last_day").alias("last_day"),
        )
    )

    def build_state(week: Column, level: Column, error: Column) -> Column:
        return F.struct(week.alias("week"), level.alias("level"), error.alias("error"))

    def decay_to_week(state: Column, week: Column) -> tuple[Column, Column]:
        level = state.level * F.pow(1 - alpha, week - state.week)
        return level, state.error + (state.level - level) / alpha

    def update_state(state: Column, entry: Column) -> Column:
        level, error = decay_to_week(state, entry.week - 1)
        smoothed = alpha * entry.units + (1 - alpha) * level
        return build_state(entry.week, smoothed, error + F.abs(entry.units - level))

    first_entry = F.col("sold")[0]
    last_week = F.col("last_week")
    later_entries = F.filter(
        "sold", lambda x: x.week.between(first_entry.week + 1, last_week)
    )
    initial_state = build_state(
        first_entry.week, first_entry.units.cast("double"), F.lit(0.0)
    )
    level, error = decay_to_week(F.col("state"), last_week)
    return (
        series.withColumn(
            "last_week", series.agg(last_complete_week(F.max("last_day"))).scalar()
        )
        .filter(first_entry.week <= last_week)
        .withColumn("state", F.aggregate(later_entries, initial_state, update_state))
        .select(
            "product_id",
            (last_week - first_entry.week + 1).alias("weeks"),
            level.alias("demand_level"),
            ratio(error, last_week - first_entry.week).alias("mean_abs_error"),
        )
    )


def estimate_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log weekly units on log price paid per category, with product fixed effects.

    With one intercept per product, least squares reduces to each product's centred sums of
    squares and cross-products, summed per category.
    """
    weekly_sales = aggregate_sales(
        filter_demand_sales(sales).filter(F.col("revenue_eur") > 0),
        "product_id",
        "week",
    )
    x = F.ln(ratio(F.col("total_revenue"), F.col("units_sold")))
    y = F.ln("units_sold")
    product_stats = weekly_sales.groupBy("product_id").agg(
        F.count("*").alias("weeks"),
        F.regr_sxx(y, x).alias("xx"),
        F.regr_sxy(y, x).alias("xy"),
    )
    slope = F.when(F.sum("xx") >= _MIN_PRICE_VARIATION, F.sum("xy") / F.sum("xx"))
    return (
        with_category(product_stats, products)
        .dropna(subset="category")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.sum("weeks").alias("observations"),
            slope.alias("elasticity"),
        )
    )


def forecast_demand(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Forecast units per store and category for a holdout of the latest four complete weeks.

    The forecast is the store's exponentially weighted weekly level in the category, times the
    chain-wide seasonal index for that category and week in the prior year. Store-level data is
    too noisy to estimate seasonality. ``naive_units`` repeats the last training week.
    """
    categories = products.select("product_id", "category").dropna()
    weekly_sales = checkpoint(
        lookup(filter_demand_sales(sales), categories, "product_id", "inner")
        .groupBy("store_id", "category", "week")
        .agg(F.sum("quantity").alias("units"), F.max("order_date").alias("last_day"))
        .join(stores, "store_id", "left_semi")
    )
    last_week = weekly_sales.agg(last_complete_week(F.max("last_day"))).first()[0]
    last_training_week = F.lit(last_week).cast("int") - FORECAST_WEEKS
    sales_with_age = weekly_sales.withColumn("age", last_training_week - F.col("week"))

    test_weeks = _levels(
        sales_with_age, ["store_id", "category"], since=["store_id"]
    ).select("*", F.posexplode("next_units").alias("ahead", "actual_units"))
    seasonal_index = F.coalesce(F.get("season", F.col("ahead")), F.lit(1.0))
    return test_weeks.join(
        _compute_seasonal_factors(sales_with_age), "category", "left"
    ).select(
        "store_id",
        "category",
        week_start_date(last_training_week + 1 + F.col("ahead")).alias("week_start"),
        "actual_units",
        F.col("last_units").alias("naive_units"),
        (F.col("level") * seasonal_index).alias("forecast_units"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared test errors for the model and the naive baseline."""
    actual = F.col("actual_units")
    return forecast.agg(
        F.count("*").alias("forecasts"),
        F.sum((F.col("forecast_units") - actual) ** 2).alias("model_squared_error"),
        F.sum((F.col("naive_units") - actual) ** 2).alias("naive_squared_error"),
    )


def _compute_seasonal_factors(weekly_sales: DataFrame) -> DataFrame:
    """Return the forecast weeks' prior-year seasonal indices for categories with enough history."""
    prior_year = weekly_sales.withColumn("age", F.col("age") - _WEEKS_PER_YEAR)
    levels = _levels(prior_year, ["category"], since=["category"])

    def compute_seasonal_index(units: Column) -> Column:
        return (units + _SEASON_PRIOR_UNITS) / (F.col("level") + _SEASON_PRIOR_UNITS)

    return levels.filter(F.col("history") >= _MIN_SEASON_WEEKS).select(
        "category", F.transform("next_units", compute_seasonal_index).alias("season")
    )


def _levels(weekly_sales: DataFrame, keys: list[str], since: list[str]) -> DataFrame:
    """Return each series' weighted mean through ``age`` 0 and its units in that and later weeks.

    The mean starts at the first week of the series' ``since`` group, so weeks before a store
    opened do not bias its level downward.
    """
    age, units = F.col("age"), F.col("units")
    series = weekly_sales.groupBy(*keys).agg(
        sum_where(age >= 0, units * F.pow(_WEEKLY_DECAY, age)).alias("weighted"),
        F.max(age).alias("oldest"),
        sum_where(age == 0, units).alias("last_units"),
        F.array(
            *(sum_where(age == -1 - n, units) for n in range(FORECAST_WEEKS))
        ).alias("next_units"),
    )
    total_weight = (1 - F.pow(_WEEKLY_DECAY, "history")) / (1 - _WEEKLY_DECAY)
    return (
        series.filter(F.col("oldest") >= 0)
        .withColumn("history", F.max("oldest").over(Window.partitionBy(*since)) + 1)
        .withColumn("level", F.col("weighted") / total_weight)
    )
