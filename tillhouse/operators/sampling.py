"""Exact-size stratified sampling without sorting entire strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.quantiles import compute_distribution
from tillhouse.runtime import materialise

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, percent: int, least: int, seed: int
) -> DataFrame:
    """Sample ``percent`` percent of each stratum and add a ``sample_weight`` column.

    The sample size is rounded up, raised to at least ``least`` and capped at the stratum size.

    Each row's unique ``key`` is hashed with the seed and the smallest hashes are selected, so the
    sample doesn't depend on row order. Hashes are counted per bucket. Buckets that fit within the
    sample size are included in full, and ordering only matters in the boundary bucket.
    """
    # Hashes far above the sampling threshold only matter in small strata, so can share a bucket.
    max_bucket = 3 * percent * (1 << _BUCKET_BITS) // 100
    bucket = F.least(F.shiftrightunsigned("_lot", 63 - _BUCKET_BITS), F.lit(max_bucket))
    bucketed_df = (
        materialise(df)
        .withColumn("_lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1))
        .withColumn("_bucket", bucket)
    )

    group_size = F.col("group_size")
    sample_size = F.least(
        group_size, F.greatest(F.ceil(group_size * percent / 100), F.lit(least))
    )
    quotas_df = compute_distribution(bucketed_df, [stratum_col], "_bucket").select(
        F.col(stratum_col).alias("_stratum"),
        F.col("_bucket").alias("_quota_bucket"),
        (sample_size - F.col("at_or_below") + F.col("frequency")).alias("_quota"),
        (group_size / sample_size).alias("sample_weight"),
    )
    same_bucket = F.col(stratum_col).eqNullSafe(F.col("_stratum")) & (
        F.col("_bucket") == F.col("_quota_bucket")
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy("_lot", key)
    )
    return (
        bucketed_df.join(
            materialise(quotas_df.filter(F.col("_quota") > 0)), same_bucket
        )
        .withColumn("_place", rank)
        .filter(F.col("_place") <= F.col("_quota"))
        .select(*df.columns, "sample_weight")
    )
