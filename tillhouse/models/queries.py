"""Entry points that run each model against a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models import (
    anomalies,
    baseline,
    categories,
    demand,
    recommendations,
    segments,
)
from tillhouse.runtime import checkpoint
from tillhouse.sources.raw import DataFolder

log = logging.getLogger(__name__)


def smoothed_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed weekly demand and its mean absolute error per product, for replenishment."""
    return demand.smooth_product_demand(DataFolder(spark, data_dir).sales("quantity"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each category."""
    data = DataFolder(spark, data_dir)
    return demand.estimate_price_elasticity(data.sales(), data.products("category"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units per store and category four weeks ahead, and log the test errors."""
    data = DataFolder(spark, data_dir)
    forecast = checkpoint(
        demand.forecast_demand(
            data.sales("quantity"), data.stores(), data.products("category")
        )
    )
    log.info("demand forecast: %s", demand.evaluate_forecast(forecast).first().asDict())
    return forecast


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand forecast's test error with a naive last-week baseline."""
    return demand.evaluate_forecast(demand_forecast(spark, data_dir))


def product_month_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly revenue with its expected revenue."""
    return cast_decimals_to_double(
        baseline.compute_product_month_baseline(DataFolder(spark, data_dir).sales())
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by category revenue mix."""
    data = DataFolder(spark, data_dir)
    products = data.products("category")
    return cast_decimals_to_double(
        segments.segment_stores(data.sales(), data.stores(), products)
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product and log the accuracy on held-out labels."""
    products = DataFolder(spark, data_dir).products()
    predictions = checkpoint(categories.predict_product_category(products))
    log.info(
        "category model: %s",
        categories.compute_held_out_accuracy(predictions).first().asDict(),
    )
    return predictions


def category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category model's accuracy on held-out labels."""
    products = DataFolder(spark, data_dir).products()
    return categories.compute_held_out_accuracy(
        categories.predict_product_category(products)
    )


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products by expected revenue that each store doesn't sell yet."""
    data = DataFolder(spark, data_dir)
    products = data.products("category")
    return recommendations.recommend_assortment(data.sales(), data.stores(), products)


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and explanation for every sale, for loss-prevention review."""
    data = DataFolder(spark, data_dir)
    sales = data.sales("payment_method")
    products = data.products("price_eur")
    return cast_decimals_to_double(
        anomalies.score_sales_anomalies(sales, data.stores(), products)
    )
