"""Incremental batch updates to silver and gold that produce the same result as a full rebuild."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import SALES
from tillhouse.functions.money import sum_where
from tillhouse.operators.changes import change_sign, signed_amount
from tillhouse.plans import gold
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.upsert import upsert
from tillhouse.runtime import releasing_scratch
from tillhouse.sources.storage import Storage


def apply_sales_batch(
    lake: Lakehouse, batch_name: str, raw: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Apply a batch of raw sales to the silver sales table and all four marts.

    The marts are updated incrementally. Gold is rebuilt only if it was already stale, because an
    earlier batch was interrupted between the two layers or another job modified silver. Batches
    may arrive in any order, and those already recorded as applied are skipped.
    """
    if batch_name in list_applied_batches(lake):
        return
    gold_was_current = gold.is_current(lake)
    with releasing_scratch(lake.spark):
        gold.sync_gold(
            lake, gold_was_current, upsert(lake.silver(SALES), raw, SALES, loaded_at)
        )
    Storage(lake.spark, lake.gold_dir).write_text(
        f"{_applied_batches_dir(lake)}/{batch_name}"
    )


def list_applied_batches(lake: Lakehouse) -> list[str]:
    """Return the names of the batches that have been applied to silver and every mart."""
    return Storage(lake.spark, lake.gold_dir).names(_applied_batches_dir(lake))


def summarise_month_changes(sales_after: DataFrame, changes: DataFrame) -> DataFrame:
    """Return monthly row counts and revenue before and after an upsert, flagging rewrites."""
    is_change = F.isnotnull("action")
    revenue = F.col("revenue_eur")
    rows_after = F.count_if(~is_change)
    revenue_after = sum_where(~is_change, revenue)
    combined = sales_after.unionByName(changes, allowMissingColumns=True)
    return combined.groupBy("year", "month").agg(
        (rows_after - sum_where(is_change, change_sign())).alias("rows_before"),
        rows_after.alias("rows_after"),
        (revenue_after - sum_where(is_change, signed_amount(revenue))).alias(
            "revenue_before"
        ),
        revenue_after.alias("revenue_after"),
        F.bool_or(is_change).alias("rewritten"),
    )


def _applied_batches_dir(lake: Lakehouse) -> str:
    """Return the directory of marker files for applied batches.

    A full rebuild of silver discards the rows that batches added, so it gets a new directory.
    """
    return f"{lake.gold_dir}/_applied_batches/{lake.silver(SALES).properties().get('origin')}"
