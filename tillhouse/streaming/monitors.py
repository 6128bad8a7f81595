"""Monitors for the raw sales stream: rejected rows, gaps in store feeds and reversed sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import SALES
from tillhouse.functions.dates import seconds_between
from tillhouse.operators.cleaning import cast_columns, has_key, meets_rule
from tillhouse.operators.joins import force_shuffle_join
from tillhouse.sources.tables import BatchLog, Table

WINDOW_DURATION_HOURS = 24
WINDOW_SLIDE_HOURS = 6
ALERT_THRESHOLD_PERCENT = 10
SESSION_GAP = timedelta(hours=72)
REVERSAL_WINDOW = timedelta(days=30)


def monitor_quality(raw_sales: DataFrame, periods: Table) -> DataStreamWriter:
    """Track the reject rate per 24-hour sliding window, and alert when it exceeds 10%.

    The state is four counters per six-hour tumbling window. That is small enough to retain
    indefinitely, so there is no watermark and late rows still count. Sliding windows are rolled up
    from these counts, which avoids duplicating each row into its four overlapping windows.
    """
    key_present = has_key(SALES)
    passes_rule = meets_rule(SALES)
    metric_conditions = {
        "rows_in": F.lit(True),
        "null_key": ~key_present,
        "failed_rule": key_present & ~passes_rule,
        "undated": key_present & passes_rule & F.isnull("order_date"),
    }
    tumbling_counts_df = (
        cast_columns(raw_sales, SALES)
        .groupBy(F.window("received_at", f"{WINDOW_SLIDE_HOURS} hours"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    offsets = [
        F.lit(timedelta(hours=hours))
        for hours in range(0, WINDOW_DURATION_HOURS, WINDOW_SLIDE_HOURS)
    ]
    window_starts = F.array(*(F.col("window.start") - offset for offset in offsets))
    rows_rejected = F.col("null_key") + F.col("failed_rule")
    rows_in = F.col("rows_in")

    def process_batch(counts_df: DataFrame, _batch_id: int) -> None:
        periods.overwrite(
            counts_df.withColumn("period_start", F.explode(window_starts))
            .groupBy("period_start")
            .agg(*(F.sum(name).alias(name) for name in metric_conditions))
            .withColumn("reject_rate", rows_rejected / rows_in)
            .withColumn(
                "alert", rows_rejected * 100 > rows_in * ALERT_THRESHOLD_PERCENT
            )
        )

    return tumbling_counts_df.writeStream.outputMode("complete").foreachBatch(
        process_batch
    )


def track_feed_sessions(raw_sales: DataFrame, sessions: Table) -> DataStreamWriter:
    """Sessionise each store's deliveries with a maximum gap of 72 hours, including open sessions.

    Rows must arrive in ``received_at`` order, as they do when it is the ingestion time. A row that
    falls inside a stored session fails the batch, because its delivery may already be counted.
    Each batch is pre-aggregated to one interval per store and day to avoid skew from busy stores.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions.includes_batch(batch_id):
            return
        intervals_df = (
            batch_df.filter(F.col("store_id") != "")
            .groupBy("store_id", F.to_date("received_at").alias("day"))
            .agg(
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
                F.count("*").alias("row_count"),
                F.count_distinct("received_at").alias("deliveries"),
            )
            .drop("day")
        )
        if sessions.exists():
            intervals_df = intervals_df.unionByName(
                sessions.read().drop("silence_seconds")
            )
        sessions.overwrite(_merge_sessions(intervals_df), batch_id=batch_id)

    return raw_sales.writeStream.foreachBatch(process_batch)


def match_reversals(raw_sales: DataFrame, pairs: BatchLog) -> DataStreamWriter:
    """Match bookings to reversals that follow within 30 days, and append each pair once.

    Either side may arrive first and the other arbitrarily late, so no watermark could safely evict
    the state of a stream-stream join. Amounts are instead logged in a table alongside ``pairs``,
    and each batch reads only those within 30 days of its own time range.
    """
    amounts_log = BatchLog(pairs.spark, f"{pairs.path}_amounts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        amounts_df = cast_columns(batch_df, SALES).filter(
            has_key(SALES) & (F.col("revenue_eur") != 0)
        )
        incoming_df = amounts_log.append(
            batch_id,
            amounts_df.select(
                "transaction_id", "received_at", "revenue_eur"
            ).distinct(),
        )
        start_time, end_time = _get_match_time_bounds(incoming_df)
        in_time_range = F.col("received_at").between(start_time, end_time)
        matches_df = _join_bookings_to_reversals(
            bookings=incoming_df, reversals=amounts_log.read().filter(in_time_range)
        )
        if (history_df := amounts_log.read_before(batch_id)) is not None:
            existing_pairs_df = pairs.read_before(batch_id).filter(
                F.col("booked_at").between(start_time, end_time)
            )
            matches_df = matches_df.unionByName(
                _join_bookings_to_reversals(
                    bookings=history_df.filter(in_time_range), reversals=incoming_df
                )
            ).join(existing_pairs_df, matches_df.columns, "left_anti")
        pairs.append(batch_id, matches_df.distinct())

    return raw_sales.writeStream.foreachBatch(process_batch)


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each store's intervals into sessions when they are at most ``SESSION_GAP`` apart."""
    store_window = Window.partitionBy("store_id").orderBy(
        "first_received", "last_received"
    )
    lagged_end = F.lag("last_received").over(store_window)
    start = F.col("first_received")
    previous_end = F.col("previous_end")
    # A delivery split across two batches ends one interval and starts the next.
    split_deliveries = F.count_if(start == previous_end)
    overlap_error = F.raise_error(
        F.concat(F.lit("rows arrived out of order for store "), "store_id")
    )
    validated_end = F.when(start < lagged_end, overlap_error).otherwise(lagged_end)
    return (
        intervals_df.withColumn("previous_end", validated_end)
        .withColumn(
            "session",
            F.count(F.when(start - previous_end > SESSION_GAP, 1)).over(store_window),
        )
        .groupBy("store_id", "session")
        .agg(
            F.min(start).alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("row_count").alias("row_count"),
            (F.sum("deliveries") - split_deliveries).alias("deliveries"),
        )
        .withColumn("silence_seconds", seconds_between(lagged_end, start))
        .drop("session")
    )


def _get_match_time_bounds(amounts_df: DataFrame) -> tuple[Column, Column]:
    """Return the time bounds of possible matches, as literals to allow predicate pushdown."""
    received_at = F.col("received_at")
    bounds = [
        F.min(received_at) - REVERSAL_WINDOW,
        F.max(received_at) + REVERSAL_WINDOW,
    ]
    start_time, end_time = amounts_df.agg(
        *(bound.cast("string") for bound in bounds)
    ).first()
    return F.lit(start_time).cast("timestamp_ntz"), F.lit(end_time).cast(
        "timestamp_ntz"
    )


def _join_bookings_to_reversals(bookings: DataFrame, reversals: DataFrame) -> DataFrame:
    """Join on id, amount and 30-day bucket, so only rows that are close in time are compared."""
    amount = F.col("revenue_eur")
    received_at = F.col("received_at")
    time_bucket = F.floor(F.unix_date(F.to_date(received_at)) / REVERSAL_WINDOW.days)
    booked_df = bookings.filter(amount > 0).select(
        "transaction_id",
        received_at.alias("booked_at"),
        amount.alias("amount"),
        time_bucket.alias("term"),
    )
    reversed_df = reversals.filter(amount < 0).select(
        "transaction_id",
        received_at.alias("reversed_at"),
        (-amount).alias("amount"),
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("term"),
    )
    delay = F.col("reversed_at") - F.col("booked_at")
    return (
        booked_df.join(
            force_shuffle_join(reversed_df), ["transaction_id", "amount", "term"]
        )
        .filter(delay.between(F.lit(timedelta(0)), F.lit(REVERSAL_WINDOW)))
        .select("transaction_id", "booked_at", "reversed_at", "amount")
    )
