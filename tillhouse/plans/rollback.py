"""Rollback of a bad sales load in silver and gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import SALES
from tillhouse.functions.dates import received_between
from tillhouse.operators.changes import UNCHANGED, UPDATED, WITHDRAWN
from tillhouse.operators.cleaning import clean, with_load_time
from tillhouse.operators.joins import (
    KeyMembershipFilter,
    build_key_filter,
    force_shuffle_join,
)
from tillhouse.plans import gold
from tillhouse.plans.bronze import is_withdrawn, read_active_rows
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.refresh import check_revenue
from tillhouse.plans.upsert import replace_rows
from tillhouse.runtime import create_local_dataframe, materialise, releasing_scratch


def roll_back_load(
    lake: Lakehouse, start: datetime, end: datetime, loaded_at: datetime | None = None
) -> None:
    """Roll back the sales rows received in the UTC interval ``[start, end)``.

    A sale whose current version arrived in the window reverts to its highest-ranked remaining
    version in bronze, or is deleted if there is none. Bronze is not modified: the window is
    recorded so that rebuilds and later delivery runs exclude it. Only the affected month
    partitions are rewritten, and the marts are updated incrementally. The operation is
    idempotent, and rerunning it completes an interrupted rollback.
    """
    if start >= end:
        raise ValueError("the window must end after it starts")
    _record_rollback_window(lake, start, end)
    silver = lake.silver(SALES)
    gold_was_current = gold.is_current(lake)
    silver.finish_write()
    with releasing_scratch(lake.spark):
        to_delete = materialise(silver.read().filter(is_withdrawn(lake, SALES)))
        candidates = build_key_filter(to_delete, SALES.key)(
            read_active_rows(lake, SALES)
        )
        restored = clean(candidates, SALES).join(
            force_shuffle_join(to_delete), SALES.key, "left_semi"
        )
        to_insert = materialise(with_load_time(restored, loaded_at))
        replace_rows(silver, to_delete, to_insert, [SALES.key])
        changes = to_delete.withColumn("action", F.lit(WITHDRAWN)).unionByName(
            to_insert.withColumn("action", F.lit(UPDATED)), allowMissingColumns=True
        )
        gold.sync_gold(lake, gold_was_current, changes)
    check_revenue(lake)


def get_sales_in_load_window(
    lake: Lakehouse, start: datetime, end: datetime
) -> DataFrame:
    """Return the silver sales that :func:`roll_back_load` would remove for this window."""
    bounds = (
        _build_load_window(lake, start, end)
        .selectExpr("string(start)", "string(end)")
        .first()
    )
    return lake.silver(SALES).read().filter(received_between(*bounds))


def with_rollback_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each sale's current state with its ``rollback_action`` and ``previous_revenue_eur``.

    ``before`` should be materialised and only needs the rows from
    :func:`get_sales_in_load_window`. All other sales in ``after`` are marked as unchanged and
    passed through without a shuffle.
    """
    previous = before.select(
        SALES.key,
        F.col("received_at").alias("previous_arrival"),
        F.col("revenue_eur").alias("previous_revenue_eur"),
    )
    key_filter = KeyMembershipFilter(previous.select(SALES.key))
    joined = previous.join(
        force_shuffle_join(key_filter.passing(after)), SALES.key, "full"
    )
    sales = joined.unionByName(key_filter.others(after), allowMissingColumns=True)
    # Revenue is never null in silver, so a null indicates a missing row.
    is_same_version = F.col("received_at").eqNullSafe(F.col("previous_arrival"))
    action = (
        F.when(F.isnull("revenue_eur"), "deleted")
        .when(F.isnull("previous_revenue_eur") | is_same_version, UNCHANGED)
        .otherwise("reverted")
    )
    previous_revenue = F.coalesce("previous_revenue_eur", "revenue_eur")
    rollback_cols = {
        "rollback_action": action,
        "previous_revenue_eur": previous_revenue,
    }
    return sales.withColumns(rollback_cols).drop("previous_arrival")


def _build_load_window(lake: Lakehouse, start: datetime, end: datetime) -> DataFrame:
    return create_local_dataframe(
        lake.spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz"
    )


def _record_rollback_window(lake: Lakehouse, start: datetime, end: datetime) -> None:
    table = lake.withdrawals()
    load_window = _build_load_window(lake, start, end)
    table.overwrite(
        load_window.union(table.read()).distinct() if table.exists() else load_window
    )
