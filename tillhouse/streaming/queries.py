"""Backfill queries that replay a data folder through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import SALES
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.seeding import create_scratch_lakehouse
from tillhouse.runtime import materialise, create_workspace
from tillhouse.sources.raw import LOAD_TIME, DataFolder
from tillhouse.sources.tables import BatchLog, Table
from tillhouse.streaming import layers, monitors, revenue
from tillhouse.streaming.feeds import replay


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files into bronze and return daily arrival counts."""
    bronze_dir = create_workspace(spark, "bronze")
    replay(DataFolder(spark, data_dir).csv_files(), layers.ingest_files, bronze_dir)
    return layers.count_daily_arrivals(spark, bronze_dir)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales into the silver table."""
    silver = create_scratch_lakehouse(spark).silver(SALES)
    replay(
        DataFolder(spark, data_dir).portioned(SALES),
        layers.maintain_silver,
        silver,
        LOAD_TIME,
    )
    return cast_decimals_to_double(silver.read().drop("ingested_at"))


def stream_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales into a mart of revenue per store and month."""
    source = DataFolder(spark, data_dir)
    mart = _create_temp_table(spark, "store_revenue")
    stores_df = materialise(source.stores().select("store_id", "store_name"))
    replay(source.portioned(SALES), revenue.maintain_store_revenue, stores_df, mart)
    return cast_decimals_to_double(mart.read())


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales into a weekly ranking of the top ten products."""
    source = DataFolder(spark, data_dir)
    rankings = _create_temp_table(spark, "top_products")
    products_df = materialise(
        source.products("product_name").select("product_id", "product_name")
    )
    replay(
        source.portioned(SALES), revenue.maintain_top_products, products_df, rankings
    )
    return cast_decimals_to_double(rankings.read())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return reject rates and alerts per 24-hour sliding window."""
    metrics = _create_temp_table(spark, "quality")
    sales_df = _read_raw_sales(
        spark, data_dir, "transaction_id", "order_date", "revenue_eur"
    )
    replay(sales_df, monitors.monitor_quality, metrics)
    return metrics.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return each store's delivery sessions."""
    sessions = _create_temp_table(spark, "feed_sessions")
    replay(
        _read_raw_sales(spark, data_dir, "store_id"),
        monitors.track_feed_sessions,
        sessions,
    )
    return sessions.read()


def stream_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return matched pairs of bookings and reversals."""
    pairs = BatchLog(spark, f"{create_workspace(spark, 'stream')}/reversals")
    sales_df = _read_raw_sales(spark, data_dir, "transaction_id", "revenue_eur")
    replay(sales_df, monitors.match_reversals, pairs)
    return cast_decimals_to_double(pairs.read().drop("batch_id"))


def _read_raw_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all raw sales, pruned to the columns a job needs so that a replay copies less data."""
    return DataFolder(spark, data_dir).portioned(SALES).select(*columns, "received_at")


def _create_temp_table(spark: SparkSession, name: str) -> Table:
    return Table(spark, f"{create_workspace(spark, 'stream')}/{name}")
