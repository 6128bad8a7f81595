"""Data dictionary: column descriptions and validation rules for the silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENT_METHODS, STORE_FORMATS
from tillhouse.operators.joins import lookup
from tillhouse.runtime import create_local_dataframe, materialise
from tillhouse.sources.tables import Table

COLUMN_DESCRIPTIONS = {
    "store_id": "The store's key, such as ST001",
    "store_name": "Chain, city and district; not unique",
    "city": "The store's city, as recorded",
    "format": f"One of {', '.join(STORE_FORMATS)}",
    "opening_year": "The year in which the store opened",
    "floor_area_m2": "Sales floor in square metres",
    "product_id": "The product's key, such as PR0001",
    "product_name": "Brand and description; not unique",
    "category": "The product's category; null if it has none or is unknown",
    "price_eur": "The current list price",
    "is_private_label": "Whether the product is of the chain's own brand",
    "weight_gram": "Weight of one unit",
    "transaction_id": "The sale's key, such as TX000001; a sale has one product",
    "order_date": "The day of the sale; null if it could not be read",
    "quantity": "Units sold",
    "unit_price_eur": "Price charged per unit, before discount",
    "discount_pct": "Discount as a fraction from 0 to 1",
    "revenue_eur": "Amount booked, after discount; never negative",
    "payment_method": f"One of {', '.join(PAYMENT_METHODS)}",
    "year": "Year of the order date",
    "month": "Month of the order date, from 1 to 12",
    "received_at": "When the kept copy of the row arrived, in UTC",
    "ingested_at": "When the row was loaded into silver",
    "total_revenue": "Exact sum of the sales' revenue",
    "transactions": "Number of sales, those of zero euros included",
    "avg_ticket": "Revenue per sale, in whole cents",
    "units_sold": "Sum of the known quantities",
    "products_sold": "Number of distinct products that sold",
}


class ValidationRule(NamedTuple):
    """A check on one column. Null values count as missing rather than passed or failed."""

    name: str
    column: str
    holds: Column


def validate(
    sales: DataFrame, stores: DataFrame, products: DataFrame, violations: Table
) -> DataFrame:
    """Count passed, failed and missing values for each rule, in one pass per table.

    Overwrites ``violations`` with the rule name, key and value of every failure.
    """
    sales_rules = [
        ValidationRule("store_known", "store_id", F.isnotnull("store_id_found")),
        ValidationRule("product_known", "product_id", F.isnotnull("product_id_found")),
        ValidationRule(
            "discount_in_range", "discount_pct", F.col("discount_pct").between(0, 1)
        ),
        ValidationRule(
            "payment_listed",
            "payment_method",
            F.col("payment_method").isin(*PAYMENT_METHODS),
        ),
    ]
    store_rules = [
        ValidationRule("format_listed", "format", F.col("format").isin(*STORE_FORMATS))
    ]
    for key, dimension_df in (("store_id", stores), ("product_id", products)):
        sales = lookup(
            sales, dimension_df.select(key, F.lit(True).alias(f"{key}_found")), key
        )

    outcomes = materialise(
        _evaluate_rules(sales, "transaction_id", sales_rules).unionByName(
            _evaluate_rules(stores, "store_id", store_rules)
        )
    )
    failures = outcomes.filter(F.col("outcome") == "failed")
    violations.overwrite(failures.select("rule_name", "key", "value"))

    rule_names = [[rule.name] for rule in (*sales_rules, *store_rules)]
    all_rules_df = create_local_dataframe(
        sales.sparkSession, rule_names, "rule_name string"
    )
    count_exprs = [
        F.sum(F.when(F.col("outcome") == outcome, F.col("count")).otherwise(0)).alias(
            outcome
        )
        for outcome in ("passed", "failed", "missing")
    ]
    return (
        outcomes.unionByName(all_rules_df, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(*count_exprs, F.min("key").alias("first_failed_key"))
        .withColumn("rule_holds", F.col("failed") == 0)
    )


def _evaluate_rules(
    df: DataFrame, key: str, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per failure, plus passed and missing counts for each rule."""

    def evaluate_rule(rule: ValidationRule) -> Column:
        value = F.col(rule.column)
        outcome = (
            F.when(value.isNull(), "missing")
            .when(rule.holds, "passed")
            .otherwise("failed")
        )
        is_failure = value.isNotNull() & ~rule.holds
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            outcome.alias("outcome"),
            F.when(is_failure, F.col(key)).alias("key"),
            F.when(is_failure, value.cast("string")).alias("value"),
        )

    outcomes = df.select(F.inline(F.array(*map(evaluate_rule, rules))))
    return outcomes.groupBy("rule_name", "outcome", "key", "value").count()
