"""Predefined scans and exports over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PRODUCTS, SALES
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.marts.revenue import enrich_sales
from tillhouse.operators.cleaning import cast_columns, clean
from tillhouse.runtime import create_workspace
from tillhouse.sources.deliveries import PROVENANCE_COLUMNS, scan_csv, scan_json
from tillhouse.sources.folders import read_csv, write_csv
from tillhouse.sources.raw import RAW_TABLE_NAMING, DataFolder
from tillhouse.sources.tables import Table

EXPORT_COLUMNS = (
    "transaction_id",
    "order_date",
    "store_id",
    "store_name",
    "product_id",
    "product_name",
    "category",
    "is_private_label",
    "quantity",
    "revenue_eur",
    "payment_method",
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered sales CSV files as strings, flagging malformed records."""
    return scan_csv(DataFolder(spark, data_dir).csv_files(), SALES).drop(
        *PROVENANCE_COLUMNS
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered sales JSON files into typed columns, flagging malformed records."""
    records_df = scan_json(DataFolder(spark, data_dir).json_files(), SALES)
    return cast_decimals_to_double(
        cast_columns(records_df, SALES).drop(*PROVENANCE_COLUMNS)
    )


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the enriched sales to a CSV directory and read them back."""
    source = DataFolder(spark, data_dir)
    folder = folder or f"{create_workspace(spark, 'export')}/sales"
    sales_df = clean(source.raw(SALES), SALES, keys_first=True)
    export_df = enrich_sales(sales_df, source.stores(), source.products()).select(
        *EXPORT_COLUMNS
    )
    write_csv(export_df, folder)
    return cast_decimals_to_double(read_csv(spark, folder, export_df.schema))


def read_stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table by path, using the schema stored in its files."""
    return Table(spark, f"{data_dir}/{RAW_TABLE_NAMING.format(SALES.name)}").read()


def write_and_read_products(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite a table with the cleaned products and read it back."""
    table = Table(spark, path or f"{create_workspace(spark, 'table')}/products")
    table.overwrite(DataFolder(spark, data_dir).silver(PRODUCTS))
    return cast_decimals_to_double(table.read())
