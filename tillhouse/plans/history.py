"""Version history of master records as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.operators.cleaning import keep_latest, filter_valid_rows


def build_version_history(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per key and ``version_no``, with the version's validity period.

    A new version starts at each row whose attributes differ from the previous row, so resending
    an unchanged record creates none. Rows are compared within each key and day, and the days are
    then linked through one summary row each. This keeps a frequently resent record (a hot key)
    from being processed in a single task.
    """
    key, attributes = dataset.key, F.col("attributes")
    records_df = keep_latest(
        filter_valid_rows(raw_df, dataset), dataset, per=["received_at"]
    ).select(
        key,
        F.to_date("received_at").alias("day"),
        F.col("received_at").alias("valid_from"),
        F.struct(*dataset.attributes).alias("attributes"),
    )
    day_window = Window.partitionBy(key, "day").orderBy("valid_from")
    candidates_df = (
        records_df.withColumn(
            "repeated", attributes.eqNullSafe(F.lag(attributes).over(day_window))
        )
        .filter(~F.col("repeated"))
        .withColumn("place", F.row_number().over(day_window))
        .withColumn("next_in_day", F.lead("valid_from").over(day_window))
    )
    versions_df = candidates_df.join(
        _compute_daily_version_offsets(candidates_df, key), [key, "day"]
    ).filter(F.col("place") > F.col("carried"))
    valid_to = F.coalesce("next_in_day", "next_after_day")
    return versions_df.select(
        key,
        "attributes.*",
        (F.col("earlier") + F.col("place") - F.col("carried"))
        .cast("int")
        .alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _compute_daily_version_offsets(candidates_df: DataFrame, key: str) -> DataFrame:
    """Compute, per key and day, the values needed to number and end-date versions across days.

    ``carried`` is 1 if the day's first row repeats the version already in effect, else 0;
    ``earlier`` counts the versions from previous days; ``next_after_day`` is the start time of
    the first version on a later day.
    """
    position = F.col("place")
    daily_df = candidates_df.groupBy(key, "day").agg(
        F.count("*").alias("candidates"),
        F.min_by("attributes", position).alias("opening"),
        F.max_by("attributes", position).alias("closing"),
        F.min("valid_from").alias("first_time"),
        F.min(F.when(position > 1, F.col("valid_from"))).alias("second_time"),
    )
    asc_window = Window.partitionBy(key).orderBy("day")
    desc_window = Window.partitionBy(key).orderBy(F.desc("day"))
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_over = (
        F.col("opening").eqNullSafe(F.lag("closing").over(asc_window)).cast("int")
    )
    num_versions = F.col("candidates") - F.col("carried")
    first_start = F.when(F.col("carried") == 0, F.col("first_time")).otherwise(
        F.col("second_time")
    )
    return daily_df.withColumn("carried", carried_over).select(
        key,
        "day",
        "carried",
        (F.sum(num_versions).over(asc_window) - num_versions).alias("earlier"),
        F.min(first_start).over(later_days_window).alias("next_after_day"),
    )
