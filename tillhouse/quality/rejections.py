"""Reports on rejected rows, superseded duplicates and their revenue impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import SALES, Dataset
from tillhouse.functions.dates import month_number, month_parts
from tillhouse.functions.money import sum_where
from tillhouse.functions.parsing import parse
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.cleaning import (
    cast_columns,
    clean,
    has_key,
    keep_latest,
    dedup_sort_key,
    filter_valid_rows,
    with_calendar,
)
from tillhouse.operators.joins import find_duplicate_keys
from tillhouse.sources.tables import Table


def rejection_reason(dataset: Dataset) -> Column:
    """Return the first applicable rejection reason for a raw row, or null if it is valid."""
    reason = F.when(empty_to_null(F.col(dataset.key)).isNull(), "null_key")
    if dataset.non_negative is None:
        return reason
    raw_amount = F.col(dataset.non_negative)
    amount = parse(raw_amount, dataset.attributes[dataset.non_negative])
    return (
        reason.when(amount >= 0, None)
        .when(empty_to_null(raw_amount).isNull(), "missing_revenue")
        .when(amount.isNull(), "unreadable_revenue")
        .otherwise("negative_revenue")
    )


def quarantine(raw_df: DataFrame, dataset: Dataset, table: Table) -> DataFrame:
    """Overwrite a quarantine table with the rejected raw rows and their ``reason``."""
    flagged_df = raw_df.withColumn("reason", rejection_reason(dataset))
    table.overwrite(flagged_df.filter(F.isnotnull("reason")))
    return table.read()


def conflicting_duplicates(raw_sales: DataFrame) -> DataFrame:
    """Find transactions whose valid duplicates conflict, with the columns and revenue affected.

    Most transactions are unique. A count on the key column alone filters them out, so only the
    few duplicated ones are compared across all attributes.
    """
    attributes = list(SALES.attributes)
    duplicates = filter_valid_rows(
        find_duplicate_keys(raw_sales, SALES.key).passing(raw_sales), SALES
    )
    versions = duplicates.groupBy("transaction_id", *attributes).agg(
        F.count("*").alias("copies"), F.max("received_at").alias("received_at")
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    conflicts = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *map(get_name_if_conflicting, attributes)).alias(
            "differing_columns"
        ),
        F.min("revenue_eur").alias("min_revenue"),
        F.max("revenue_eur").alias("max_revenue"),
        F.min_by("revenue_eur", dedup_sort_key(attributes)).alias("kept_revenue"),
    )
    return conflicts.filter(F.col("versions") > 1)


def reconcile_revenue(raw_sales: DataFrame) -> DataFrame:
    """Reconcile each month's raw revenue to its gold revenue, exact to the cent."""
    typed_sales = with_calendar(cast_columns(raw_sales, SALES), SALES)
    cleaned_sales = clean(raw_sales, SALES, "revenue_eur")
    combined_sales = typed_sales.withColumn("is_raw", F.lit(True)).unionByName(
        cleaned_sales.withColumn("is_raw", F.lit(False)), allowMissingColumns=True
    )
    is_raw = F.col("is_raw")
    key_present = has_key(SALES)
    amount = F.col("revenue_eur")
    gold_revenue = sum_where(~is_raw, amount)
    return combined_sales.groupBy("year", "month").agg(
        F.count_if(is_raw).alias("raw_rows"),
        F.count_if(is_raw & amount.isNull()).alias("no_amount_rows"),
        sum_where(is_raw, amount).alias("raw_revenue"),
        sum_where(is_raw & ~key_present, amount).alias("null_key_revenue"),
        sum_where(is_raw & key_present & (amount < 0), amount).alias(
            "negative_revenue"
        ),
        (sum_where(is_raw & key_present & (amount >= 0), amount) - gold_revenue).alias(
            "superseded_revenue"
        ),
        gold_revenue.alias("gold_revenue"),
    )


def month_restatement(raw_sales: DataFrame) -> DataFrame:
    """Compare each month's revenue at month-end close with its final revenue and count changes.

    A month closes at the start of the second day of the next month. To avoid cleaning the data
    once per month, transactions are deduplicated per close period. Each version is valid until
    superseded in a later period, and counts towards its order month's closing revenue if it was
    valid at that month's close.
    """
    close_period = month_number(F.date_sub(F.to_date("received_at"), 1))
    valid_sales = (
        filter_valid_rows(raw_sales, SALES)
        .drop("payment_method")
        .withColumn("known", close_period)
    )
    version_window = Window.partitionBy("transaction_id").orderBy("known")
    versions = keep_latest(valid_sales, SALES, per=["known"]).withColumns(
        {
            "dated": month_number(F.col("order_date")),
            "replaced": F.lead("known").over(version_window),
        }
    )
    order_month = F.col("dated")
    is_final = F.isnull("replaced")
    valid_at_close = (F.col("known") <= order_month) & (
        is_final | (order_month < F.col("replaced"))
    )
    sales = (
        versions.filter(F.isnotnull("dated") & (valid_at_close | is_final))
        .groupBy("transaction_id", "dated")
        .agg(
            F.max(F.when(valid_at_close, F.col("revenue_eur"))).alias("closing"),
            F.max(F.when(is_final, F.col("revenue_eur"))).alias("final"),
        )
    )
    closing, final = F.col("closing"), F.col("final")
    closing_revenue, final_revenue = (
        F.coalesce(F.sum(x), F.lit(0)) for x in (closing, final)
    )
    return (
        sales.withColumns(month_parts(F.col("dated")))
        .groupBy("year", "month")
        .agg(
            closing_revenue.alias("closing_revenue"),
            final_revenue.alias("final_revenue"),
            (final_revenue - closing_revenue).alias("restatement"),
            F.count_if(closing.isNull()).alias("added"),
            F.count_if(final.isNull()).alias("removed"),
            F.count_if(closing != final).alias("revalued"),
        )
    )
