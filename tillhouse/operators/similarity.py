"""Cosine similarity between a moderate number of high-dimensional, sparse profiles.

A self-join on features would emit a row for every pair of profiles that shares one. Instead, the
features are sharded across tasks, each task multiplies its block of the matrix by its transpose,
and only those partial products are shuffled and summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialise, get_min_parallelism

# Together these bound a task's dense matrix: two tiles of profiles by one shard of features.
_PROFILES_PER_TILE = 1024
_FEATURES_PER_SHARD = 16384
# A narrower shard would emit more partial products than it has matrix entries.
_MIN_FEATURES_PER_SHARD = 2048


def compute_cosine_similarities(
    df: DataFrame,
    profile_col: str,
    feature_col: str,
    weight_col: str,
    tile_size: int = _PROFILES_PER_TILE,
) -> DataFrame:
    """Compute the cosine ``similarity`` and ``shared`` feature count per profile and ``peer``.

    ``df`` must hold one positive weight per profile and feature, with string profile IDs.
    Pairs with no shared features are omitted; all other pairs appear in both orders.
    """
    entries_df = materialise(
        df.select(
            F.col(profile_col).alias("profile"),
            F.col(feature_col).alias("feature"),
            F.col(weight_col).cast("double").alias("weight"),
        )
    )
    num_profiles, num_features = entries_df.agg(
        *map(F.approx_count_distinct, ("profile", "feature"))
    ).first()
    num_tiles = max(1, math.ceil(num_profiles / tile_size))
    num_tasks = get_min_parallelism(df.sparkSession)
    shard_size = min(
        max(num_features // num_tasks, _MIN_FEATURES_PER_SHARD), _FEATURES_PER_SHARD
    )
    num_shards = max(1, math.ceil(num_features / shard_size))

    tiled_df = entries_df.withColumns(
        {
            "shard": F.pmod(F.xxhash64("feature"), F.lit(num_shards)),
            "tile": F.pmod(F.hash("profile"), F.lit(num_tiles)),
            "other": F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))),
        }
    ).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    dot_products_df = (
        tiled_df.repartition(num_tasks, "shard", "low", "high")
        .groupBy("shard", "low", "high")
        .applyInArrow(
            _make_multiply_task(),
            "profile string, peer string, dot double, shared long",
        )
        .groupBy("profile", "peer")
        .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
    )
    norms_df = entries_df.groupBy("profile").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    similarity = F.col("dot") / (F.col("norm") * F.col("peer_norm"))
    return (
        dot_products_df.join(norms_df, "profile")
        .join(norms_df.toDF("peer", "peer_norm"), "peer")
        .select(
            F.col("profile").alias(profile_col),
            "peer",
            similarity.alias("similarity"),
            "shared",
        )
    )


def _make_multiply_task() -> Callable[[pa.Table], pa.Table]:
    """Return the task function as a closure, so that workers don't need this package installed."""

    def multiply_block(entries: pa.Table) -> pa.Table:
        profiles = entries["profile"].combine_chunks().dictionary_encode()
        features = entries["feature"].combine_chunks().dictionary_encode()
        profile_ids = profiles.dictionary
        row_idx = profiles.indices.to_numpy()
        matrix = np.zeros((len(profile_ids), len(features.dictionary)))
        matrix[row_idx, features.indices.to_numpy()] = entries["weight"].to_numpy()
        has_feature = (matrix > 0).astype(np.float32)
        dot_products = matrix @ matrix.T
        shared_counts = has_feature @ has_feature.T

        # To avoid double counting, pairs within a tile are only emitted by its single-tile task.
        group_ids = np.arange(len(profile_ids))
        if entries["low"][0] != entries["high"][0]:
            group_ids[row_idx] = entries["tile"].to_numpy()
        left, right = np.nonzero(
            (shared_counts > 0) & (group_ids[:, None] != group_ids[None, :])
        )
        return pa.table(
            {
                "profile": profile_ids.take(left),
                "peer": profile_ids.take(right),
                "dot": dot_products[left, right],
                "shared": shared_counts[left, right].astype(np.int64),
            }
        )

    return multiply_block
