"""Keeps a table's Spark catalog entry in sync with its storage location."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillhouse.sources.storage import Storage

WITHHELD_SUFFIX = "__being_written"


def identifier(*parts: str) -> str:
    """Build a dot-separated SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class CatalogRegistration:
    """Manages a table's catalog entry. All operations are no-ops if the table is not registered.

    Spark treats a missing directory of a catalog table as empty. The table is therefore renamed
    while directories are moved, so readers get an error instead of incorrect results.
    """

    def __init__(self, spark: SparkSession, schema: str, name: str):
        self._spark = spark
        self.name = identifier(schema, name)
        self.withheld_name = identifier(schema, name + WITHHELD_SUFFIX)

    def withhold(self, path: str) -> None:
        """Hide the table from readers under a temporary name, if it is registered at this path."""
        if self.stands_for(self.name, path):
            self._spark.sql(f"ALTER TABLE {self.name} RENAME TO {self.withheld_name}")

    def release(self, path: str, is_partitioned: bool) -> None:
        """Restore a hidden table's name and refresh its file and partition metadata."""
        if self.stands_for(self.withheld_name, path):
            if is_partitioned:
                self._spark.sql(f"REPAIR TABLE {self.withheld_name} SYNC PARTITIONS")
            self._spark.sql(f"ALTER TABLE {self.withheld_name} RENAME TO {self.name}")
            self._spark.catalog.refreshTable(self.name)

    def stands_for(self, name: str, path: str) -> bool:
        """Return whether the catalog has an external table with this name at this path."""
        if not self._spark.catalog.tableExists(name):
            return False
        try:
            describe_rows = self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        except AnalysisException as error:
            # The table belongs to another lakehouse, whose writer renamed it after the check above.
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                return False
            raise
        details = {row[0]: row[1] for row in describe_rows}
        if details["Type"] != "EXTERNAL":
            return False
        return (
            Storage(self._spark, details["Location"]).qualified(details["Location"])
            == path
        )
