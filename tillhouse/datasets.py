"""Definitions of the three business datasets, shared by readers, cleaning and quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
FRACTION = DecimalType(5, 4)
TEXT = StringType()
INTEGER = IntegerType()
DATE = DateType()
BOOLEAN = BooleanType()

# Values allowed by the data dictionary.
STORE_FORMATS = ("superstore", "city", "neighbourhood")
PAYMENT_METHODS = ("pin", "cash", "app")


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and constraints of a cleaned dataset.

    Attributes:
        name: Name of the landing folder and of the bronze and silver tables.
        key: Business key column, unique in silver.
        key_prefix: Prefix of a standard key.
        key_width: Minimum number of digits in a standard key.
        attributes: Non-key columns and their types, in tie-break order for deduplication.
        non_negative: Optional amount column that must be non-null and at least 0.
        dated_by: Optional date column from which silver derives ``year`` and ``month``.
    """

    name: str
    key: str
    key_prefix: str
    key_width: int
    attributes: Mapping[str, DataType]
    non_negative: str | None = None
    dated_by: str | None = None

    @property
    def types(self) -> dict[str, DataType]:
        """The type of every business column, key first."""
        return {self.key: TEXT, **self.attributes}

    @property
    def columns(self) -> list[str]:
        """The business columns, key first."""
        return list(self.types)

    @property
    def calendar_columns(self) -> tuple[str, ...]:
        """The date-derived columns, which also partition the silver table."""
        return ("year", "month") if self.dated_by else ()

    @property
    def silver_columns(self) -> list[str]:
        """All silver columns, including the audit timestamps."""
        return [*self.columns, "received_at", *self.calendar_columns, "ingested_at"]

    @property
    def raw_schema(self) -> StructType:
        """The raw input schema: every business column as a string, plus ``received_at``."""
        fields = [StructField(name, TEXT) for name in self.columns]
        return StructType([*fields, StructField("received_at", TimestampNTZType())])


STORES = Dataset(
    name="stores",
    key="store_id",
    key_prefix="ST",
    key_width=3,
    attributes={
        "store_name": TEXT,
        "city": TEXT,
        "format": TEXT,
        "opening_year": INTEGER,
        "floor_area_m2": INTEGER,
    },
)

PRODUCTS = Dataset(
    name="products",
    key="product_id",
    key_prefix="PR",
    key_width=4,
    attributes={
        "product_name": TEXT,
        "category": TEXT,
        "price_eur": MONEY,
        "is_private_label": BOOLEAN,
        "weight_gram": INTEGER,
    },
)

SALES = Dataset(
    name="sales",
    key="transaction_id",
    key_prefix="TX",
    key_width=6,
    attributes={
        "order_date": DATE,
        "store_id": TEXT,
        "product_id": TEXT,
        "quantity": INTEGER,
        "unit_price_eur": MONEY,
        "discount_pct": FRACTION,
        "revenue_eur": MONEY,
        "payment_method": TEXT,
    },
    non_negative="revenue_eur",
    dated_by="order_date",
)

DATASETS = (STORES, PRODUCTS, SALES)
