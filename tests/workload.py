"""Query profiling from Spark event logs, and synthetic retail data to profile against."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.rows import raw, make_sale
from tillhouse.datasets import PRODUCTS, SALES, STORES
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.raw import CSV_FILES_SCHEMA, JSON_FILES_SCHEMA

SALES_COUNT = 20_000


class QueryMetrics(NamedTuple):
    """A query's sorted result rows, shuffle bytes written and maximum rows read by one task.

    ``held_rows`` is the maximum one task read into a sort, hash table or similar buffer.
    ``scanned_rows`` is the total number of rows read from files across all tasks.
    """

    rows: list[tuple]
    shuffled_bytes: int
    task_rows: int
    held_rows: int
    scanned_rows: int


def profile_query(
    spark: SparkSession, query: Callable[..., DataFrame], *args: object
) -> QueryMetrics:
    """Run ``query(spark, *args)`` with a dedicated event log and return its metrics."""
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            rows = sorted(map(tuple, query(spark, *args).collect()), key=repr)
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    rows_read = [
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in task_metrics
    ]
    buffered_rows = (
        count
        for count, task in zip(rows_read, task_metrics, strict=True)
        if _buffers_rows(task)
    )
    shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    scanned_rows = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    return QueryMetrics(
        rows,
        shuffled_bytes,
        max(rows_read),
        max(buffered_rows, default=0),
        scanned_rows,
    )


def _buffers_rows(task: dict) -> bool:
    """Return whether a task used execution memory, excluding aggregation to a single row."""
    shuffle_records = task["Shuffle Write Metrics"]["Shuffle Records Written"]
    return task["Peak Execution Memory"] > 0 and shuffle_records != 1


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session that defaults to one task and treats the synthetic sales as large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.tillhouse.taskBytes", "64k")
    return session


def write_retail_data(spark: SparkSession, output_dir: Path) -> str:
    """Write a data folder with a year of synthetic sales, including corrections for every month."""
    rng = Random(0)
    start = datetime(2024, 1, 1)
    sales = []
    for sale_number in range(SALES_COUNT):
        day = start + timedelta(days=sale_number * 366 // SALES_COUNT)
        row = make_sale(
            sale_number,
            order_date=day.date(),
            store_id=f"ST{rng.randrange(40):03}",
            product_id=f"PR{rng.randrange(30):04}",
            quantity=rng.randrange(1, 10),
            unit_price_eur=rng.randrange(900) / 100,
            revenue_eur=rng.randrange(9000) / 100,
            received_at=day + timedelta(days=1),
        )
        sales.append(row)
        if sale_number % 50 == 0:
            corrected_at = datetime(2024, 10, 1) + timedelta(days=rng.randrange(90))
            sales.append(row | {"revenue_eur": 1, "received_at": corrected_at})

    def make_dimension_row(key_column: str, key_value: str, *columns: str) -> dict:
        return {key_column: key_value} | {
            column: rng.randbytes(12).hex() for column in columns
        }

    stores = [
        make_dimension_row("store_id", f"ST{n:03}", "store_name", "city")
        for n in range(40)
    ]
    products = [
        make_dimension_row("product_id", f"PR{n:04}", "product_name")
        for n in range(1000)
    ]
    csv_lines = "".join(
        f"TX{n:06},2025-01-05,3\n" for n in range(0, SALES_COUNT + 5000, 100)
    )
    csv_content = f"transaction_id,order_date,revenue_eur\n{csv_lines}"
    landing_files = [(1, "sales.csv", datetime(2025, 1, 6), csv_content, "sales")]
    tables = {
        "raw_sales": raw(spark, SALES, sales).repartitionByRange(16, "received_at"),
        "raw_stores": raw(spark, STORES, stores).coalesce(1),
        "raw_products": raw(spark, PRODUCTS, products).coalesce(1),
        "csv_files": create_local_dataframe(spark, landing_files, CSV_FILES_SCHEMA),
        "json_files": create_local_dataframe(spark, [], JSON_FILES_SCHEMA),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


def write_single_row_group_data(spark: SparkSession, output_dir: Path) -> str:
    """Like :func:`write_retail_data`, but write each table as one unsplittable row group."""
    for table_path in Path(write_retail_data(spark, output_dir / "split")).iterdir():
        spark.read.parquet(str(table_path)).coalesce(1).write.parquet(
            str(output_dir / table_path.name)
        )
    return str(output_dir)
