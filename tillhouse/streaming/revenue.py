"""Incremental revenue aggregates over the sales stream, including corrections.

A streaming aggregation cannot retract an amount it has already counted. Each batch is therefore
compared with a ledger of all earlier batches to produce change records, including a retraction
for every superseded version. Those changes are then applied to the stored totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import week_start_date, week_number
from tillhouse.functions.money import MONEY_TOTAL
from tillhouse.marts.revenue import average_ticket, revenue_desc_order
from tillhouse.operators.changes import change_sign, signed_amount
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.tables import Table
from tillhouse.streaming.ledger import SalesLedger


def maintain_store_revenue(
    raw_sales: DataFrame, stores: DataFrame, mart: Table
) -> DataStreamWriter:
    """Incrementally update a mart of revenue per store and month, storing its ledger alongside."""
    group_keys = ["store_id", "year", "month"]
    ledger = SalesLedger(mart.spark, f"{mart.path}_ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mart.includes_batch(batch_id):
            return
        changes_df = ledger.post(batch_df, batch_id)
        totals_df = _apply_changes_to_totals(
            mart.read() if mart.exists() else None, changes_df, group_keys
        )
        enriched_df = totals_df.join(stores, "store_id", "left")
        mart.overwrite(
            enriched_df.select(
                *group_keys,
                "store_name",
                "total_revenue",
                "transactions",
                average_ticket(),
            ),
            batch_id=batch_id,
        )

    return raw_sales.writeStream.foreachBatch(process_batch)


def maintain_top_products(
    raw_sales: DataFrame, products: DataFrame, rankings: Table, count: int = 10
) -> DataStreamWriter:
    """Incrementally update each week's top ``count`` products by revenue.

    A correction can move any product into the top N, so all weekly totals are stored alongside the
    rankings, partitioned by quarter. A batch rewrites and re-ranks only the affected partitions.
    """
    group_keys = ["quarter", "week_start", "product_id"]
    ledger = SalesLedger(rankings.spark, f"{rankings.path}_ledger")
    totals = Table(rankings.spark, f"{rankings.path}_totals", partition_by=["quarter"])
    quarter = F.trunc("week_start", "quarter")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if rankings.includes_batch(batch_id):
            return
        changes_df = (
            ledger.post(batch_df, batch_id)
            .dropna(subset=["order_date", "product_id"])
            .withColumn("week_start", week_start_date(week_number(F.col("order_date"))))
            .withColumn("quarter", quarter)
        )
        affected_partitions = totals.partitions_of(changes_df)
        if not totals.includes_batch(batch_id):
            existing_df = totals.read(affected_partitions) if totals.exists() else None
            updated_df = _apply_changes_to_totals(existing_df, changes_df, group_keys)
            totals.overwrite_partitions(
                updated_df, affected_partitions, batch_id=batch_id
            )

        top_products_df = top_n_per_group(
            totals.read(affected_partitions),
            ["week_start"],
            revenue_desc_order("product_id"),
            count,
        )
        ranked_df = top_products_df.join(products, "product_id", "left").select(
            "week_start", "sort_position", "product_id", "product_name", "total_revenue"
        )
        if rankings.exists():
            published_df = rankings.read().withColumn("quarter", quarter)
            unchanged_df = published_df.filter(
                ~totals.belongs_in(affected_partitions)
            ).drop("quarter")
            ranked_df = ranked_df.unionByName(unchanged_df)
        rankings.overwrite(ranked_df, batch_id=batch_id)

    return raw_sales.writeStream.foreachBatch(process_batch)


def _apply_changes_to_totals(
    existing_df: DataFrame | None, changes_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add signed changes to the existing totals, dropping groups with no remaining sales."""
    deltas_df = changes_df.select(
        *group_keys,
        signed_amount(F.col("revenue_eur")).alias("total_revenue"),
        change_sign().alias("transactions"),
    )
    if existing_df is not None:
        deltas_df = deltas_df.unionByName(existing_df.select(*deltas_df.columns))
    totals_df = deltas_df.groupBy(*group_keys).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("transactions").alias("transactions"),
    )
    return totals_df.filter(F.col("transactions") > 0)
