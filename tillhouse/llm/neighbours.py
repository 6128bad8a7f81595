"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Spark range-partitions all vectors by their keys on several Hilbert curves. A query's candidates
are the vectors within a window around its position on each curve. Candidates are scored exactly
within their partition, then the top results from all windows are merged and ranked.

The required window size depends on the data: small for clustered vectors, and a large fraction of
the table for unstructured ones. It is therefore calibrated on a sample of queries whose exact
neighbours are found by a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_runs, find_run_starts
from tillhouse.llm.batches import (
    Batches,
    Columns,
    group_by_key,
    map_batches,
    map_groups,
    to_matrix,
    numbers,
)
from tillhouse.llm.hilbert import ShiftedCurves
from tillhouse.llm.training import draw_sample
from tillhouse.operators.joins import join_groups, lookup, force_shuffle_join
from tillhouse.operators.ranking import (
    running_sum,
    top_n_per_group,
    with_running_aggregates,
)
from tillhouse.runtime import checkpoint, materialise

NUM_CURVES = 16
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 256

_MIN_WINDOW_RADIUS = 32
_LEAST_SEGMENT_VECTORS = 512
_MAX_SEGMENT_VALUES = 1 << 22
_SCORE_BATCH_SIZE = 1 << 20
_PAIR_SCHEMA = "query binary, found binary, first_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    curves: int = NUM_CURVES,
    reach: int | None = None,
    target_recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, contains a null
    or non-finite value, or does not have the most common length in ``vectors``. Duplicate ids keep
    the lexicographically smallest vector. Score ties are broken by lowest id. Identical vectors are
    indexed and searched only once. Extra columns are ignored, and empty input produces empty output.

    Args:
        vectors: DataFrame with ``vec_id`` and ``embedding``.
        queries: DataFrame with the same columns. Its rows need not appear in ``vectors``.
        k: Number of neighbours per query.
        curves: Number of curves. More allow smaller windows, but each shuffles the vectors once.
        reach: Window radius, in vectors on either side of a query on each curve. Defaults to the
            smallest radius that achieves ``target_recall`` on the calibration sample.
        target_recall: Fraction of true neighbours to retrieve.
        calibration_queries: Maximum size of the calibration sample, which is sent to every task.
        seed: Random seed for the curves and the sample.

    Returns:
        ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score`` (cosine similarity in double
        precision).
    """
    if min(k, curves) < 1:
        raise ValueError("k and curves must be positive")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dimensions = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    combined = materialise(_union_vectors_and_queries(vectors, queries, dimensions))
    # Search for k + 1 neighbours because a query may match itself.
    points = materialise(_deduplicate_vectors(combined, k + 1))
    positions = materialise(
        _compute_curve_positions(points, ShiftedCurves(dimensions, curves, seed))
    )
    if reach is None:
        sample = draw_sample(points.filter("asked"), calibration_queries, seed)
        reach = max(
            _calibrate_window_radius(points, positions, sample, k + 1, target_recall),
            _MIN_WINDOW_RADIUS,
        )
    reach = max(reach, k + 1)
    matches = _search_curves(
        points, positions, reach, compute_segment_size(reach, dimensions), k + 1
    )

    matches_with_ids = lookup(
        matches, points.select(F.col("point").alias("found"), "ids"), "found"
    )
    neighbours = (
        matches_with_ids.select("query", -F.col("score"), F.explode("ids"))
        .toDF("point", "distance", "vec_id")
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias(
                "nearest"
            )
        )
        .join(points.select("point", "group_size"), "point")
    )
    query_points = combined.filter("is_query").select(
        "point", F.col("vec_id").alias("query_id")
    )
    excluding_self = F.filter(
        "nearest", lambda neighbour: neighbour.vec_id != F.col("query_id")
    )
    return (
        join_groups(query_points, materialise(neighbours), "point")
        .select(
            "query_id",
            F.posexplode(F.slice(excluding_self, 1, k)).alias("place", "neighbour"),
        )
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "neighbour.vec_id",
            (0.0 - F.col("neighbour.distance")).alias("score"),
        )
    )


def compute_segment_size(reach: int, dimensions: int) -> int:
    """Compute how many vectors of a curve a task holds at once. This does not affect results.

    Each query is replicated to every segment its window overlaps. Segment size therefore grows
    with the window, up to a memory limit, keeping replication at about five copies per window.
    """
    return max(
        min(reach // 2, _MAX_SEGMENT_VALUES // dimensions), _LEAST_SEGMENT_VECTORS
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _union_vectors_and_queries(
    vectors: DataFrame, queries: DataFrame, dimensions: int
) -> DataFrame:
    """Union both inputs, deduplicating each by id, and add ``point``, a hash of the vector."""
    combined = vectors.withColumn("is_query", F.lit(False))
    combined = combined.unionByName(queries.withColumn("is_query", F.lit(True)))
    hashes = (F.xxhash64(F.lit(salt), "vector") for salt in range(2))
    return (
        combined.filter(F.size("vector") == dimensions)
        .groupBy("is_query", "vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("point", F.unhex(F.format_string("%016x%016x", *hashes)))
    )


def _deduplicate_vectors(df: DataFrame, wanted: int) -> DataFrame:
    """Return each distinct vector with its query count and the lowest ids, which win score ties."""
    lowest_ids = top_n_per_group(df, ["point", "is_query"], [F.col("vec_id")], wanted)
    ids = F.sort_array(F.collect_list(F.when(~F.col("is_query"), F.col("vec_id"))))
    query_counts = df.groupBy("point").agg(F.count_if("is_query").alias("group_size"))
    return (
        lowest_ids.groupBy("point")
        .agg(F.first("vector").alias("vector"), ids.alias("ids"))
        .join(force_shuffle_join(query_counts), "point")
        .withColumns({"first_id": F.get("ids", 0), "asked": F.col("group_size") > 0})
    )


def _compute_curve_positions(points: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Compute each point's positions as a running count of indexed points across all curves."""

    def compute_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"])
            for curve in range(curves.count):
                curve_ids = np.full(len(unit_vectors), curve, np.int32)
                yield batch["point"], batch["indexed"], curve_ids, *curves.locate(
                    unit_vectors, curve
                )

    keys = map_batches(
        points.select(
            "point", "vector", F.col("first_id").isNotNull().alias("indexed")
        ),
        compute_keys,
        "point binary, indexed boolean, curve int, key long, coordinate float",
    )
    order_by = [F.col(name) for name in ("curve", "key", "coordinate", "point")]
    positions = with_running_aggregates(
        keys, order_by, place=running_sum(F.col("indexed").cast("long"))
    )
    return positions.groupBy("point").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def _calibrate_window_radius(
    points: DataFrame,
    positions: DataFrame,
    sample: DataFrame,
    wanted: int,
    recall: float,
) -> int:
    """Estimate the window radius needed to achieve ``recall`` on the sampled queries."""
    query_batches = (
        sample.select("point", "vector").toArrow().combine_chunks().to_batches()
    )

    def scan(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for queries in query_batches:
                yield from _find_top_k_pairs(queries, batch, wanted)

    candidates = map_batches(
        points.dropna(subset="first_id").drop("ids"), scan, _PAIR_SCHEMA
    )
    pairs = checkpoint(
        _top_k_per_query(candidates, wanted).filter(F.col("query") != F.col("found"))
    )
    endpoints = pairs.select(
        "query", "found", F.explode(F.array("query", "found")).alias("point")
    )
    gaps = F.zip_with(
        F.min("places"), F.max("places"), lambda left, right: F.abs(left - right)
    )
    min_gaps = positions.join(F.broadcast(endpoints), "point").groupBy("query", "found")
    min_gaps = min_gaps.agg(F.array_min(gaps).alias("gap"))
    return min_gaps.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0


def _search_curves(
    points: DataFrame, positions: DataFrame, reach: int, segment_size: int, wanted: int
) -> DataFrame:
    """Split the curves into segments and search those that overlap each query's windows."""
    num_indexed = points.dropna(subset="first_id").count()
    curve_points = points.join(force_shuffle_join(positions), "point").select(
        "point",
        "vector",
        "first_id",
        "asked",
        F.posexplode("places").alias("curve", "place"),
    )
    curve = F.col("curve").cast("long")
    offset = F.col("place") - curve * num_indexed
    first_segment = curve * (num_indexed // segment_size + 1)
    window_bounds = F.greatest(offset - reach, F.lit(0)), F.least(
        offset + reach, F.lit(num_indexed)
    )
    point_segment, min_segment, max_segment = (
        first_segment + F.call_function("div", position, F.lit(segment_size))
        for position in (offset, *window_bounds)
    )

    def build_routes(segments: Column, is_query: bool, condition: Column) -> Column:
        query_flag = F.lit(is_query).alias("guest")
        routes = F.transform(
            segments, lambda segment: F.struct(segment.alias("segment"), query_flag)
        )
        return F.when(condition, routes).otherwise(F.array())

    index_routes = build_routes(
        F.array(point_segment), False, F.col("first_id").isNotNull()
    )
    query_routes = build_routes(
        F.sequence(min_segment, max_segment), True, F.col("asked")
    )
    routed = curve_points.select(
        "point",
        "vector",
        "first_id",
        "place",
        F.inline(F.concat(index_routes, query_routes)),
    )
    search = partial(_search_segment, reach=reach, wanted=wanted)
    return _top_k_per_query(
        map_groups(routed, ["segment", "guest"], search, _PAIR_SCHEMA).distinct(),
        wanted,
    )


def _search_segment(batches: Batches, reach: int, wanted: int) -> Iterator[Columns]:
    members = None
    for is_query, group_batches in group_by_key(batches, "guest"):
        if not is_query:
            members = pa.concat_batches(list(group_batches))
        elif members is not None:
            for queries in group_batches:
                yield from _find_top_k_pairs(queries, members, wanted, reach)


def _find_top_k_pairs(
    queries: pa.RecordBatch,
    members: pa.RecordBatch,
    wanted: int,
    reach: int | None = None,
) -> Iterator[Columns]:
    """Yield each query's top matches in ``members``, within ``reach`` of its position if set."""
    member_vectors = _to_unit_vectors(members["vector"])
    ids = numbers(members["first_id"])
    chunk_size = max(_SCORE_BATCH_SIZE // len(member_vectors), 1)
    for chunk in (
        queries.slice(i, chunk_size) for i in range(0, queries.num_rows, chunk_size)
    ):
        query_vectors = _to_unit_vectors(chunk["vector"])
        approx_scores = query_vectors @ member_vectors.T
        if reach is not None:
            gaps = np.abs(numbers(chunk["place"])[:, None] - numbers(members["place"]))
            approx_scores[gaps > reach] = -np.inf
        k = min(wanted, len(member_vectors))
        threshold = np.maximum(
            np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-12, -2
        )
        query_idx, member_idx = np.nonzero(approx_scores >= threshold)
        # Matmul rounding depends on matrix position. Rescore so a pair always gets the same score.
        scores = (query_vectors[query_idx] * member_vectors[member_idx]).sum(axis=1)
        order = np.lexsort((ids[member_idx], -scores, query_idx))
        starts = find_run_starts(query_idx)
        top_k = order[
            np.arange(len(order)) - expand_runs(starts, starts, len(order)) < wanted
        ]
        query_idx = query_idx[top_k]
        member_idx = member_idx[top_k]
        yield chunk["point"].take(query_idx), members["point"].take(member_idx), ids[
            member_idx
        ], scores[top_k]


def _top_k_per_query(pairs: DataFrame, wanted: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["query"], [F.desc("score"), F.col("first_id")], wanted
    )


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = to_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
