"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import DATASETS, SALES, Dataset
from tillhouse.operators.joins import union_all
from tillhouse.plans.incremental import apply_sales_batch
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.upsert import upsert
from tillhouse.runtime import run_concurrently, releasing_scratch
from tillhouse.sources.deliveries import scan_csv
from tillhouse.sources.tables import BatchLog, Table


def ingest_files(csv_files: DataFrame, bronze_dir: str) -> DataStreamWriter:
    """Append the raw lines of incoming CSV files to their dataset's bronze table.

    Lines keep their file id, line number and arrival time. Files are deduplicated by id using
    Spark's state store, so a redelivered file is not loaded twice.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        spark = files_df.sparkSession

        def append_lines(dataset: Dataset) -> None:
            lines_df = scan_csv(files_df, dataset)
            bronze_df = lines_df.withColumn(
                "line", F.when(F.col("malformed"), F.col("line"))
            )
            BatchLog(spark, f"{bronze_dir}/{dataset.name}").append(batch_id, bronze_df)

        # count() forces a state store commit even if a replayed batch is already in all three tables.
        files_df.persist().count()
        try:
            run_concurrently(spark, append_lines, DATASETS)
        finally:
            files_df.unpersist()

    return csv_files.dropDuplicates(["file_id"]).writeStream.foreachBatch(process_batch)


def count_daily_arrivals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count files, lines and malformed lines loaded by :func:`ingest_files` per dataset and day."""
    lines_df = union_all(
        BatchLog(spark, f"{bronze_dir}/{dataset.name}")
        .read()
        .select(
            F.lit(dataset.name).alias("dataset"), "file_id", "received_at", "malformed"
        )
        for dataset in DATASETS
    )
    return lines_df.groupBy(
        "dataset", F.to_date("received_at").alias("arrival_date")
    ).agg(
        F.count_distinct("file_id").alias("files"),
        F.count("*").alias("row_count"),
        F.count_if("malformed").alias("malformed_rows"),
    )


def maintain_silver(
    raw_sales: DataFrame, silver: Table, loaded_at: datetime | None = None
) -> DataStreamWriter:
    """Upsert each batch of raw sales into silver.

    The table itself holds the state, so there is no watermark and late rows are always processed.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with releasing_scratch(silver.spark):
            upsert(silver, batch_df, SALES, loaded_at)

    return raw_sales.writeStream.foreachBatch(process_batch)


def maintain_gold(
    raw_sales: DataFrame, lakehouse: Lakehouse, feed_name: str
) -> DataStreamWriter:
    """Apply each batch of raw sales to silver sales and the four marts of an existing lakehouse.

    Batch ids are prefixed with ``feed_name``, so the name must be unique per checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_sales_batch(lakehouse, f"{feed_name}-{batch_id}", batch_df)

    return raw_sales.writeStream.foreachBatch(process_batch)
