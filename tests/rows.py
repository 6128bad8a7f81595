"""Hand-written sample data and DataFrame helpers for tests."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.datasets import PRODUCTS, SALES, STORES, Dataset
from tillhouse.operators.cleaning import clean
from tillhouse.runtime import create_local_dataframe

RECEIVED_AT = datetime(2024, 6, 1, 3)
LATER_RECEIVED_AT = RECEIVED_AT + timedelta(days=1)
LOADED_AT = datetime(2024, 6, 2, tzinfo=UTC)

# Covers a duplicate, a missing key, two malformed integers and a store without sales.
STORES_CSV = """\
store_id,store_name,city,format,opening_year,floor_area_m2
ST001,Shop Alder North,Alder,superstore,1999,3000
ST001,Shop Alder North,Alder,superstore,1999,3000
ST002,Shop Port Birch East,Port,city,unknown,450.7
ST003,Shop Cedar West,Cedar,neighbourhood,2010,600
,Shop Nowhere South,Nowhere,city,2000,500
"""

# Covers a duplicate, a missing key, and an unsold product with an invalid price and flag.
PRODUCTS_CSV = """\
product_id,product_name,category,price_eur,is_private_label,weight_gram
PR0001,Milk,Dairy,2.00,True,1000
PR0002,Baker's loaf,Bread & Cake,2.50,False,500
PR0002,Baker's loaf,Bread & Cake,2.50,False,500
PR0003,Butter,Dairy,n/a,maybe,250
,Ghost,Dairy,1.00,False,100
"""

# Covers duplicates, a leap day, an invalid date, orphaned foreign keys, and zero, negative and
# missing revenue.
SALES_CSV = f"""\
{",".join(SALES.columns)}
TX000001,2024-01-05,ST001,PR0001,5,2.00,0,10.00,pin
TX000001,2024-01-05,ST001,PR0001,5,2.00,0,10.00,pin
TX000002,2024-02-29,ST001,PR0002,5,2.50,0.2,10.00,cash
TX000003,2025-01-10,ST001,PR0001,0,2.00,0,0.00,app
TX000004,2024-02-30,ST002,PR9999,1,4.00,0,4.00,pin
TX000005,2024-01-20,ST999,PR9998,3,1.00,0,3.00,pin
TX000006,2024-01-21,ST002,PR0001,1,2.00,0,-2.00,pin
TX000007,2024-01-22,ST002,PR0001,1,2.00,0,,pin
,2024-01-23,ST002,PR0001,1,2.00,0,2.00,pin
TX000008,2024-02-02,ST002,,1,1.00,0,-1.00,cash
TX000008,2024-02-01,ST002,,1,1.00,0,1.00,cash
"""

SAMPLE_CSV_BY_DATASET = {STORES: STORES_CSV, PRODUCTS: PRODUCTS_CSV, SALES: SALES_CSV}


def make_sale(number: int, **overrides) -> dict:
    """Build a raw sales row from valid defaults and optional field overrides."""
    defaults = (
        f"TX{number:06}",
        "2024-01-05",
        "ST001",
        "PR0001",
        1,
        "2.00",
        0,
        "2.00",
        "pin",
    )
    return dict(zip(SALES.columns, defaults, strict=True)) | overrides


def raw(spark: SparkSession, dataset: Dataset, rows: Iterable[dict]) -> DataFrame:
    """Create a raw DataFrame with dataset columns as strings and missing values as null."""

    def to_raw_values(row: dict) -> list:
        values = [
            None if row.get(name) is None else str(row[name])
            for name in dataset.columns
        ]
        return [*values, row.get("received_at", RECEIVED_AT)]

    return create_local_dataframe(
        spark, map(to_raw_values, rows), dataset.raw_schema.toDDL()
    )


def silver(spark: SparkSession, dataset: Dataset, rows: Iterable[dict]) -> DataFrame:
    """Create a silver DataFrame by cleaning the given raw rows."""
    return clean(raw(spark, dataset, rows), dataset)


def get_sample_rows(dataset: Dataset) -> list[dict]:
    """Return the dataset's raw rows for the three-store sample chain."""
    return list(csv.DictReader(io.StringIO(SAMPLE_CSV_BY_DATASET[dataset])))


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
