"""Storage layout of the bronze, silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.sources.registration import CatalogRegistration
from tillhouse.sources.retention import RetentionPolicy
from tillhouse.sources.tables import Table

MARTS = (
    "revenue_by_store",
    "revenue_by_category",
    "revenue_by_month",
    "revenue_by_product",
)

# Catalog schema for each table exposed to analysts.
SCHEMA_BY_DATASET = {"stores": "retail", "sales": "retail", "products": "products"}
SCHEMA_BY_DATASET |= dict.fromkeys(MARTS, "analytics")


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the three layers, which may be on different storage systems.

    ``bronze_naming`` is a format string that maps a dataset name to its bronze table name, so raw
    tables that are already columnar can be used as bronze in place. Catalog entries of registered
    tables are kept in sync on every write.
    """

    spark: SparkSession
    bronze_dir: str
    silver_dir: str
    gold_dir: str
    file_format: str = "parquet"
    bronze_naming: str = "{}"
    retention: RetentionPolicy | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        retention: RetentionPolicy | None = None,
    ) -> Lakehouse:
        """Create a lakehouse with all three layers under one root directory."""
        layer_dirs = (f"{root}/{layer}" for layer in ("bronze", "silver", "gold"))
        return cls(spark, *layer_dirs, file_format, retention=retention)

    def bronze(self, dataset: Dataset) -> Table:
        """Return the bronze table of a dataset's raw rows."""
        return self._table(
            f"{self.bronze_dir}/{self.bronze_naming.format(dataset.name)}"
        )

    def deliveries(self, dataset: Dataset) -> Table:
        """Return the bronze table of deliveries since the full load, partitioned by arrival day."""
        return self._table(
            f"{self.bronze_dir}/{dataset.name}_deliveries", "arrival_date"
        )

    def damaged(self, dataset: Dataset) -> Table:
        """Return the table of full-load lines that could not be parsed into the expected fields."""
        return self._table(f"{self.bronze_dir}/{dataset.name}_damaged")

    def unloaded_files(self) -> Table:
        """Return the table of files that yielded no well-formed lines in the last delivery run."""
        return self._table(f"{self.bronze_dir}/unloaded_files")

    def silver(self, dataset: Dataset) -> Table:
        """Return the silver table of a dataset's cleaned rows.

        Each file is sorted by key. Sales are partitioned by month.
        """
        return self._table(
            f"{self.silver_dir}/{dataset.name}",
            *dataset.calendar_columns,
            sort_by=[dataset.key],
            registration=self._registration(dataset.name),
        )

    def withdrawals(self) -> Table:
        """Return the table of arrival-time windows whose sales are excluded from silver."""
        return self._table(f"{self.silver_dir}/withdrawn_loads")

    def quarantine(self, dataset: Dataset) -> Table:
        """Return the table of lines rejected from silver, partitioned by arrival month."""
        return self._table(
            f"{self.silver_dir}/{dataset.name}_quarantine", "arrival_month"
        )

    def gold(self, name: str) -> Table:
        """Return a mart or other gold table by name."""
        return self._table(
            f"{self.gold_dir}/{name}", registration=self._registration(name)
        )

    def tables(self) -> list[tuple[str, str, Table]]:
        """Return the ten tables that a full refresh publishes, as ``(layer, name, table)``."""
        return [
            *(("bronze", dataset.name, self.bronze(dataset)) for dataset in DATASETS),
            *(("silver", dataset.name, self.silver(dataset)) for dataset in DATASETS),
            *(("gold", mart, self.gold(mart)) for mart in MARTS),
        ]

    def _registration(self, name: str) -> CatalogRegistration | None:
        return (
            CatalogRegistration(self.spark, SCHEMA_BY_DATASET[name], name)
            if name in SCHEMA_BY_DATASET
            else None
        )

    def _table(self, path: str, *partition_by: str, **options) -> Table:
        return Table(
            self.spark,
            path,
            partition_by,
            self.file_format,
            retention=self.retention,
            **options,
        )
