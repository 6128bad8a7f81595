"""Completeness checks for orphan references, stale feeds, sequence gaps and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, SALES
from tillhouse.functions.keys import business_key, key_number
from tillhouse.functions.money import ratio
from tillhouse.operators.cleaning import cast_columns, meets_rule, dedup_sort_key
from tillhouse.operators.joins import union_all
from tillhouse.operators.quantiles import compute_distribution, percentile
from tillhouse.operators.ranking import running_max, with_running_aggregates
from tillhouse.operators.series import fill_gaps
from tillhouse.plans.layers import Lakehouse
from tillhouse.runtime import checkpoint

# Transaction numbers are checked in blocks of 2 ** 6, each packed into a long as a bitmap.
_BLOCK_BITS = 6


def find_orphan_references(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return store and product IDs found in sales but not in master data, with their revenue."""
    references = sales.withColumnsRenamed(
        {"store_id": "store", "product_id": "product"}
    ).unpivot(
        ["order_date", "revenue_eur"], ["store", "product"], "dimension", "missing_id"
    )
    totals = references.groupBy("dimension", "missing_id").agg(
        F.count("*").alias("transactions"),
        F.sum("revenue_eur").alias("total_revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    dimension_keys = union_all(
        df.select(
            F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("missing_id")
        )
        for name, df in (("store", stores), ("product", products))
    )
    return totals.join(dimension_keys, ["dimension", "missing_id"], "left_anti")


def get_latest_load_times(lake: Lakehouse) -> DataFrame:
    """Return the row count and latest ``ingested_at`` of each silver table."""
    metrics = (
        F.count("*").alias("row_count"),
        F.max("ingested_at").alias("latest_load"),
    )
    return union_all(
        lake.silver(dataset).read().agg(F.lit(dataset.name).alias("dataset"), *metrics)
        for dataset in DATASETS
    )


def check_freshness(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    as_of: date,
    max_age_days: int = 7,
) -> DataFrame:
    """Classify each table and each known store's sales feed as FRESH, STALE or NO_DATA.

    Age is measured from arrival time rather than load time, so reloaded old data is still stale.
    """
    metrics = [
        F.count("*").alias("row_count"),
        F.max("received_at").alias("latest_received"),
    ]
    feeds = checkpoint(sales.groupBy(F.col("store_id").alias("subject")).agg(*metrics))
    table_stats = {
        "sales": feeds.agg(
            F.sum("row_count").alias("row_count"),
            F.max("latest_received").alias("latest_received"),
        ),
        "stores": stores.agg(*metrics),
        "products": products.agg(*metrics),
    }
    per_table = union_all(
        df.withColumn("subject", F.lit(name)) for name, df in table_stats.items()
    )
    per_store = stores.select(F.col("store_id").alias("subject")).join(
        feeds, "subject", "left"
    )
    subjects = per_table.withColumn("scope", F.lit("table")).unionByName(
        per_store.withColumn("scope", F.lit("store"))
    )
    age = F.datediff(F.lit(as_of), F.to_date("latest_received"))
    status = (
        F.when(age.isNull(), "NO_DATA")
        .when(age > max_age_days, "STALE")
        .otherwise("FRESH")
    )
    return subjects.select(
        "scope",
        "subject",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "latest_received",
        age.alias("age_days"),
        status.alias("status"),
    )


def compute_delivery_latency(raw_sales: DataFrame) -> DataFrame:
    """Compute per-store statistics for the delay in days between order date and first arrival.

    First arrival is the earliest across a sale's duplicates, so a resend doesn't make it late. A
    single aggregation finds both that timestamp and the record that deduplication keeps.
    """
    attributes = [name for name in SALES.attributes if name != "payment_method"]
    typed = cast_columns(raw_sales.filter(F.col("transaction_id") != ""), SALES)
    sales = typed.groupBy("transaction_id").agg(
        F.min("received_at").alias("first_arrival"),
        F.min(F.when(meets_rule(SALES), dedup_sort_key(attributes))).alias("kept"),
    )
    delay = F.col("delay")
    frequency = F.col("frequency")
    delays = sales.select(
        "kept.store_id",
        F.datediff(F.to_date("first_arrival"), "kept.order_date").alias("delay"),
    ).filter(delay.isNotNull())
    return (
        compute_distribution(delays, ["store_id"], "delay")
        .groupBy("store_id")
        .agg(
            F.sum(frequency).alias("transactions"),
            F.sum(F.when(delay > 1, frequency).otherwise(0)).alias("late_sales"),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("future_dated"),
            ratio(F.sum(delay * frequency), F.sum(frequency)).alias("mean_delay_days"),
            percentile("delay", 95).alias("p95_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def find_missing_sales_days(
    sales: DataFrame, stores: DataFrame, min_days: int = 3
) -> DataFrame:
    """Return date ranges with no sales for each known store, up to the latest date in ``sales``."""
    days = checkpoint(
        sales.dropna(subset="order_date").select("store_id", "order_date").distinct()
    )
    latest_day = days.agg(F.max("order_date")).scalar()
    next_day = F.lead("order_date").over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    gaps = days.join(stores, "store_id", "left_semi").withColumn("next_day", next_day)
    gap_end = F.coalesce(F.date_sub("next_day", 1), latest_day)
    return gaps.select(
        "store_id",
        F.date_add("order_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "order_date").alias("gap_days"),
        F.isnull("next_day").alias("ongoing"),
    ).filter(F.col("gap_days") >= min_days)


def detect_daily_volume_anomalies(
    sales: DataFrame, stores: DataFrame, weeks: int = 8, min_difference: int = 3
) -> DataFrame:
    """Flag days when a store's transaction count is at least double or at most half its baseline.

    The baseline is the rolling average for the same weekday over the preceding ``weeks`` weeks.
    """
    counts = (
        sales.dropna(subset="order_date")
        .groupBy("store_id", "order_date")
        .agg(F.count("*").alias("transactions"))
        .join(stores, "store_id", "left_semi")
    )
    weekday_window = Window.partitionBy("store_id", F.weekday("order_date")).orderBy(
        "order_date"
    )
    days = fill_gaps(counts, ["store_id"], "order_date", "transactions").withColumns(
        {
            "baseline": F.avg("transactions").over(
                weekday_window.rowsBetween(-weeks, -1)
            ),
            "week_no": F.row_number().over(weekday_window),
        }
    )
    volume = F.col("transactions")
    baseline = F.col("baseline")
    alert = F.when(volume >= baseline * 2, "spike").when(volume * 2 <= baseline, "drop")
    return (
        days.filter(
            (F.col("week_no") > weeks) & (F.abs(volume - baseline) >= min_difference)
        )
        .select(
            "store_id", "order_date", "transactions", "baseline", alert.alias("alert")
        )
        .filter(F.isnotnull("alert"))
    )


def find_transaction_number_gaps(raw_sales: DataFrame) -> DataFrame:
    """Return the ranges of missing transaction numbers.

    Numbers are packed into bitmaps before the shuffle, which makes a dense sequence 64 times
    smaller. A gap ends wherever a set bit follows an unset one.
    """
    block_size = 1 << _BLOCK_BITS
    number = F.col("number")
    one = F.lit(1).cast("long")
    blocks = (
        raw_sales.select(key_number(F.col("transaction_id"), SALES).alias("number"))
        .groupBy((number - number % block_size).alias("base"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", one, (number % block_size).cast("int"))
            ).alias("bits")
        )
        .filter(F.isnotnull("bits"))
    )
    # Convert to a bit string, lowest bit first: "1101" represents base, base + 1 and base + 3.
    blocks = blocks.select("base", F.reverse(F.bin("bits")).alias("present"))
    block_max = F.col("base") + F.length("present") - 1
    blocks = with_running_aggregates(
        blocks, [F.asc("base")], before=running_max(block_max)
    )

    offset, bitmap = F.col("offset"), F.col("present")
    starts = blocks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length(bitmap) - 1))
    )
    starts = starts.filter(
        F.substr(F.concat(F.lit("0"), bitmap), offset + 1, F.lit(2)) == "01"
    )
    gap_offset = F.length(F.rtrim(F.left(bitmap, offset), F.lit("0")))
    first_missing = F.when(gap_offset > 0, F.col("base") + gap_offset).otherwise(
        F.col("before") + 1
    )
    gaps = starts.select(
        first_missing.alias("first_missing"),
        (F.col("base") + offset - 1).alias("last_missing"),
    )
    return gaps.filter(F.col("first_missing") <= F.col("last_missing")).withColumns(
        {
            "missing_count": F.col("last_missing") - F.col("first_missing") + 1,
            "first_missing_id": business_key(F.col("first_missing"), SALES),
        }
    )
