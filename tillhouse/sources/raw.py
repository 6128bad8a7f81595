"""Access to the raw Parquet tables that are the input to every predefined query."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import PRODUCTS, SALES, STORES, Dataset
from tillhouse.operators.cleaning import clean, with_load_time
from tillhouse.sources.sizing import (
    repartition_oversized_scan,
    exceeds_broadcast_threshold,
    configure_partition_sizes,
)

# Default load timestamp for predefined queries, fixed so that reruns are deterministic.
LOAD_TIME = datetime(2025, 2, 1, tzinfo=UTC)

RAW_TABLE_NAMING = "raw_{}.parquet"
JSON_FILES_SCHEMA = (
    "file_id long, file_path string, received_at timestamp_ntz, file_text string"
)
CSV_FILES_SCHEMA = f"{JSON_FILES_SCHEMA}, dataset string"


@dataclass(frozen=True)
class DataFolder:
    """Reads ``raw_sales``, ``raw_stores``, ``raw_products``, ``csv_files`` and ``json_files``.

    Each is a Parquet file or directory named ``<name>.parquet`` under ``path``.
    """

    spark: SparkSession
    path: str

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return all raw rows of a dataset, as strings."""
        table_path = self._raw_table(dataset)
        configure_partition_sizes(self.spark, table_path)
        return self.spark.read.schema(dataset.raw_schema).parquet(table_path)

    def portioned(self, dataset: Dataset) -> DataFrame:
        """Like :meth:`raw`, repartitioned if needed for memory-intensive steps such as a sort."""
        return repartition_oversized_scan(self.raw(dataset), self._raw_table(dataset))

    def silver(self, dataset: Dataset, loaded_at: datetime = LOAD_TIME) -> DataFrame:
        """Return a dataset's cleaned rows with their load timestamp."""
        return with_load_time(clean(self.portioned(dataset), dataset), loaded_at)

    def silver_sales_to_join(
        self, dimension: Dataset, loaded_at: datetime = LOAD_TIME
    ) -> DataFrame:
        """Return the :meth:`silver` sales so that cleaning and a dimension join shuffle them once.

        If the dimension is too large to broadcast, cleaning shuffles only keys and duplicate sales.
        """
        if not exceeds_broadcast_threshold(self.spark, self._raw_table(dimension)):
            return self.silver(SALES, loaded_at)
        return with_load_time(clean(self.raw(SALES), SALES, keys_first=True), loaded_at)

    def sales(self, through: str = "revenue_eur") -> DataFrame:
        """Return cleaned sales with columns up to ``through`` plus arrival time, year and month."""
        return clean(self.portioned(SALES), SALES, through)

    def stores(self) -> DataFrame:
        """Return cleaned stores."""
        return clean(self.raw(STORES), STORES)

    def products(self, through: str | None = None) -> DataFrame:
        """Return cleaned products, optionally with only the columns up to ``through``."""
        return clean(self.raw(PRODUCTS), PRODUCTS, through)

    def csv_files(self) -> DataFrame:
        """Return one row per pending CSV file, with its full text."""
        return self.spark.read.schema(CSV_FILES_SCHEMA).parquet(
            f"{self.path}/csv_files.parquet"
        )

    def json_files(self) -> DataFrame:
        """Return one row per pending JSON sales file, with its full text."""
        df = self.spark.read.schema(JSON_FILES_SCHEMA).parquet(
            f"{self.path}/json_files.parquet"
        )
        return df.withColumn("dataset", F.lit(SALES.name))

    def _raw_table(self, dataset: Dataset) -> str:
        return f"{self.path}/{RAW_TABLE_NAMING.format(dataset.name)}"
