"""Register the silver and gold tables in the Spark catalog so analysts can query them with SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.datasets import DATASETS
from tillhouse.governance.dictionary import COLUMN_DESCRIPTIONS
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import SCHEMA_BY_DATASET, Lakehouse
from tillhouse.sources.registration import (
    WITHHELD_SUFFIX,
    CatalogRegistration,
    identifier,
)
from tillhouse.sources.tables import Table, find_schema_differences

_ROLES_PROPERTY = "reader_roles"

SCHEMAS = {
    "retail": "The chain's stores and what they sold",
    "products": "The product catalogue",
    "analytics": "Revenue marts for reports and dashboards",
}


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a stored table. Roles are recorded, not enforced."""

    schema: str
    name: str
    description: str
    reader_roles: tuple[str, ...]


# Table descriptions and the access matrix (reader roles per table).
_MART_READER_ROLES = ("data_engineer", "data_analyst", "management")
_PUBLISHED_TABLES = {
    "sales": ("One clean row per transaction", ("data_engineer",)),
    "stores": (
        "Each store's place, format and floor area",
        ("data_engineer", "data_analyst", "logistics"),
    ),
    "products": (
        "Each product's category, list price and weight",
        ("data_engineer", "data_analyst", "category_manager"),
    ),
    "revenue_by_store": ("Revenue and average ticket per store", _MART_READER_ROLES),
    "revenue_by_category": ("Revenue and units per category", _MART_READER_ROLES),
    "revenue_by_month": ("Revenue and transactions per month", _MART_READER_ROLES),
    "revenue_by_product": (
        "Revenue and units of every product sold",
        (*_MART_READER_ROLES, "category_manager"),
    ),
}
ENTRIES = tuple(
    CatalogEntry(SCHEMA_BY_DATASET[name], name, *metadata)
    for name, metadata in _PUBLISHED_TABLES.items()
)


def register_catalog(lake: Lakehouse) -> None:
    """Create the schemas and register the seven silver and gold tables. Idempotent."""
    create_schemas(lake.spark)
    silver_tables = {dataset.name: lake.silver(dataset) for dataset in DATASETS}
    for entry in ENTRIES:
        register_table(entry, silver_tables.get(entry.name) or lake.gold(entry.name))


def create_schemas(spark: SparkSession) -> None:
    """Create the three schemas with their comments if they do not exist."""
    for schema, comment in SCHEMAS.items():
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} COMMENT {_quote_literal(comment)}"
        )


def register_table(entry: CatalogEntry, table: Table) -> None:
    """Register an external table with column comments, without copying data.

    An existing entry is recreated if the table's location or schema has changed. Added and
    removed partitions are synced to the catalog.

    Raises:
        ValueError: If the name is taken by a table that was not registered here.
        RuntimeError: If a write to the table is in progress, or was interrupted and needs a rerun.
    """
    spark = table.spark
    name = identifier(entry.schema, entry.name)
    if table.has_unfinished_write():
        raise RuntimeError(
            f"a write to {table.path} is unfinished; run its job again first"
        )
    registration = CatalogRegistration(spark, entry.schema, entry.name)
    registration.release(table.path, bool(table.partition_by))
    for existing_name in filter(
        spark.catalog.tableExists, (name, registration.withheld_name)
    ):
        is_external = spark.catalog.getTable(existing_name).tableType == "EXTERNAL"
        if not is_external or _get_reader_roles(spark, existing_name) is None:
            raise ValueError(
                f"{existing_name} already exists and belongs to something else"
            )
        has_moved = not registration.stands_for(existing_name, table.path)
        if has_moved or find_schema_differences(
            spark.table(existing_name).schema, table.schema()
        ):
            # Dropping an external table removes its catalog entry but keeps the data files.
            spark.sql(f"DROP TABLE {existing_name}")

    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, table.partition_by))})"
    )
    roles = ",".join(sorted(entry.reader_roles))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column_ddl, table.schema()))})"
        f" USING {table.file_format} {partition_clause if table.partition_by else ''}"
        f" LOCATION {_quote_literal(table.path)} COMMENT {_quote_literal(entry.description)}"
        f" TBLPROPERTIES ({_ROLES_PROPERTY} = {_quote_literal(roles)})"
    )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def list_tables(spark: SparkSession) -> DataFrame:
    """List the registered tables with their catalog descriptions, reader roles and row counts."""

    def describe_table(schema: str, table_name: str, description: str) -> DataFrame:
        qualified_name = identifier(schema, table_name)
        return spark.table(qualified_name).agg(
            F.lit(schema).alias("schema_name"),
            F.lit(table_name).alias("table_name"),
            F.lit(_get_reader_roles(spark, qualified_name))
            .cast("string")
            .alias("reader_roles"),
            F.lit(description).cast("string").alias("description"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        describe_table(schema, table.name, table.description)
        for schema in SCHEMAS
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary and not table.name.endswith(WITHHELD_SUFFIX)
    )


def run_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run an analyst's SQL query.

    The SQL is wrapped as a subquery, so Spark's parser rejects statements that modify a table.
    """
    return spark.sql(f"(\n{sql.strip().removesuffix(';')}\n)")


def _get_reader_roles(spark: SparkSession, table_name: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        _ROLES_PROPERTY
    )


def _column_ddl(field: StructField) -> str:
    description = COLUMN_DESCRIPTIONS.get(field.name)
    comment = f" COMMENT {_quote_literal(description)}" if description else ""
    return f"{identifier(field.name)} {field.dataType.simpleString()}{comment}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
