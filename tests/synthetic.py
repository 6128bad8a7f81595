"""Generate synthetic store, product and sales data of any size for tests.

Every value is sampled from a hash of the seed, the field name and the row key. Unlike ``rand``,
this is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    FRACTION,
    MONEY,
    PRODUCTS,
    SALES,
    STORE_FORMATS,
    STORES,
    Dataset,
)
from tillhouse.functions.dates import date_offset
from tillhouse.functions.keys import business_key
from tillhouse.functions.money import net_revenue
from tillhouse.functions.text import city_from_name
from tillhouse.operators.ranking import number_rows
from tillhouse.sources.folders import write_csv

SEED = 42

# Ranges and choices to sample from. Repeating a value increases its sampling weight.
OPENING_YEARS = (1995, 2020)
FLOOR_AREAS_M2 = (400, 3500)
PRICES_IN_CENTS = (79, 899)
WEIGHTS_GRAM = (100, 250, 500, 750, 1000)
QUANTITIES = (1, 10)
DISCOUNTS = ("0", "0", "0", "0.10", "0.15", "0.20")
PAYMENTS = ("pin", "pin", "pin", "cash", "app")
SALES_PERIOD = (date(2024, 1, 1), date(2024, 12, 31))

# Vocabulary for fictional store and product names.
CITIES = (
    "Alderton",
    "Birchmoor",
    "Cedarby",
    "Elmwick",
    "Hazelford",
    "Larchmere",
    "Oakhithe",
)
DISTRICTS = ("Centre", "North", "East", "South", "West", "Harbour", "Station")
CATEGORIES = ("Bakery", "Dairy", "Drinks", "Frozen", "Household", "Pantry")
RANGES = ("Basic", "Classic", "Finest", "Organic", "Family")


def generate_keys(spark: SparkSession, dataset: Dataset, count: int) -> DataFrame:
    """Generate the dataset's business keys, numbered from 1 to ``count``."""
    return spark.range(1, count + 1).select(
        business_key(F.col("id"), dataset).alias(dataset.key)
    )


def generate_stores(keys_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate a synthetic store for each ``store_id``."""
    sampler = _UniformSampler(seed, STORES)
    name = F.concat_ws(
        " ",
        F.lit("Market"),
        sampler.one_of("city", CITIES),
        sampler.one_of("district", DISTRICTS),
    )
    return keys_df.withColumn("store_name", name).select(
        "store_id",
        "store_name",
        city_from_name(F.col("store_name")).alias("city"),
        sampler.one_of("format", STORE_FORMATS),
        sampler.between("opening_year", *OPENING_YEARS).cast("int"),
        sampler.between("floor_area_m2", *FLOOR_AREAS_M2).cast("int"),
    )


def generate_products(keys_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate a synthetic product for each ``product_id``."""
    sampler = _UniformSampler(seed, PRODUCTS)
    name = F.concat_ws(" ", sampler.one_of("range", RANGES), "category", "product_id")
    price = sampler.between("price_eur", *PRICES_IN_CENTS).cast(MONEY) / 100
    return keys_df.withColumn(
        "category", sampler.one_of("category", CATEGORIES)
    ).select(
        "product_id",
        name.alias("product_name"),
        "category",
        price.cast(MONEY).alias("price_eur"),
        sampler.one_of("is_private_label", (True, False)),
        sampler.one_of("weight_gram", WEIGHTS_GRAM),
    )


def generate_sales(
    keys_df: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    period: tuple[date, date] = SALES_PERIOD,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic sale for each ``transaction_id``.

    Each sale references a sampled store and product, and uses that product's list price.
    """
    sampler = _UniformSampler(seed, SALES)
    sales_df = keys_df.select("transaction_id")
    prices_df = products.select("product_id", "price_eur").filter(
        F.col("price_eur") >= 0
    )
    for key, dim_df in (
        ("store_id", stores.select("store_id")),
        ("product_id", prices_df),
    ):
        numbered_df = number_rows(dim_df, [F.asc(key)])
        position = sampler.between(key, 1, max(numbered_df.count(), 1))
        sales_df = sales_df.withColumn("sort_position", position).join(
            numbered_df, "sort_position"
        )

    start, end = period
    order_date = date_offset(
        F.lit(start), sampler.between("order_date", 0, (end - start).days)
    )
    generated_df = sales_df.withColumns(
        {
            "order_date": order_date,
            "quantity": sampler.between("quantity", *QUANTITIES).cast("int"),
            "unit_price_eur": F.col("price_eur"),
            "discount_pct": sampler.one_of("discount_pct", DISCOUNTS).cast(FRACTION),
            "payment_method": sampler.one_of("payment_method", PAYMENTS),
        }
    )
    revenue = net_revenue(
        F.col("unit_price_eur"), F.col("quantity"), F.col("discount_pct")
    )
    return generated_df.withColumn("revenue_eur", revenue.try_cast(MONEY)).select(
        *SALES.columns
    )


def write_synthetic_landing(
    spark: SparkSession,
    landing_dir: str,
    stores: int = 10,
    products: int = 30,
    sales: int = 5000,
    seed: int = SEED,
) -> None:
    """Write synthetic datasets with the given row counts to CSV directories in the landing zone."""
    stores_df = generate_stores(generate_keys(spark, STORES, stores), seed)
    products_df = generate_products(generate_keys(spark, PRODUCTS, products), seed)
    sale_keys_df = generate_keys(spark, SALES, sales)
    sales_df = generate_sales(sale_keys_df, stores_df, products_df, seed=seed)
    for dataset, df in (
        (STORES, stores_df),
        (PRODUCTS, products_df),
        (SALES, sales_df),
    ):
        write_csv(df, f"{landing_dir}/{dataset.name}")


class _UniformSampler:
    """Hash-based uniform sampler for one dataset. Each column is aliased to its field name."""

    def __init__(self, seed: int, dataset: Dataset):
        self._seed = seed
        self._key = dataset.key

    def between(self, field: str, low: int, high: int) -> Column:
        row_hash = F.xxhash64(F.lit(f"{self._seed}:{field}"), self._key)
        return (F.pmod(row_hash, F.lit(high - low + 1)) + low).alias(field)

    def one_of(self, field: str, values: Sequence) -> Column:
        index = self.between(field, 0, len(values) - 1).cast("int")
        return F.get(F.lit(list(values)), index).alias(field)
