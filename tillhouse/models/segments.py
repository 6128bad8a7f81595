"""Store segmentation for assortment planning, using k-means on category revenue mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.marts.revenue import aggregate_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import checkpoint, create_local_dataframe

_PROFILES_PER_PARTITION = 50_000
_MOST_ITERATIONS = 1000
_MOST_STARTS = 20


def segment_stores(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return each active store's segment and its distance to the segment centroid.

    K-means runs to convergence, so every store is assigned to its nearest centroid. Segments are
    non-empty and numbered in order of their smallest store id.
    """
    profiles = checkpoint(_build_store_profiles(sales, stores, products))
    if profiles.isEmpty():
        placeholder_cols = [F.lit(0).alias("segment"), F.lit(0.0).alias("distance")]
        return profiles.select("store_id", "total_revenue", *placeholder_cols)

    model = _fit_kmeans(profiles, num_segments, seed)
    assignments = model.transform(_with_features(profiles))
    min_store_ids = dict(
        assignments.groupBy("prediction").agg(F.min("store_id")).collect()
    )
    numbered_clusters = enumerate(sorted(min_store_ids, key=min_store_ids.get), start=1)
    centroids = model.clusterCenters()
    centroids_df = create_local_dataframe(
        sales.sparkSession,
        [
            (cluster, segment, centroids[cluster].tolist())
            for segment, cluster in numbered_clusters
        ],
        "prediction int, segment int, centre array<double>",
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids_df, "prediction").select(
        "store_id", "total_revenue", "segment", distance.alias("distance")
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying until it converges with no empty segments."""
    # Deduplicate profiles into weighted points, so that k never exceeds the number of points.
    points = profiles.groupBy("profile").agg(F.count("*").alias("stores"))
    num_points = points.count()
    # Initial centroids are sampled, so reproducibility needs fixed partitioning and row order.
    partitioned = points.repartition(
        num_points // _PROFILES_PER_PARTITION + 2, "profile"
    )
    training_df = checkpoint(
        _with_features(partitioned.sortWithinPartitions("profile"))
    )

    num_clusters = min(num_segments, num_points)
    kmeans = KMeans(
        k=max(num_clusters, 2), tol=1e-12, maxIter=_MOST_ITERATIONS, weightCol="stores"
    )
    for attempt in range(_MOST_STARTS):
        # k-means|| initialises better, but may find too few centroids on very small inputs.
        kmeans.setInitMode("random" if attempt else "k-means||").setSeed(seed + attempt)
        model = kmeans.fit(training_df)
        has_converged = model.summary.numIter < _MOST_ITERATIONS
        if (
            has_converged
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model
    raise RuntimeError(
        f"none of {_MOST_STARTS} starts settled with every segment filled"
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))


def _build_store_profiles(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known store's revenue and a ``profile`` array of category revenue shares."""
    categories = products.select("product_id", "category").dropna()
    categorised_sales = lookup(sales, categories, "product_id", "inner")
    store_category_sales = checkpoint(
        aggregate_sales(categorised_sales, "store_id", "category")
        .filter(F.col("total_revenue") > 0)
        .join(stores, "store_id", "left_semi")
    )
    category_indices = number_rows(
        store_category_sales.select("category").distinct(), [F.asc("category")]
    )
    revenues = F.map_from_entries(
        F.collect_list(F.struct("sort_position", "total_revenue"))
    )
    store_revenues = (
        store_category_sales.join(category_indices, "category")
        .groupBy("store_id")
        .agg(revenues.alias("revenues"), F.sum("total_revenue").alias("total_revenue"))
    )

    def compute_share(category_index: Column) -> Column:
        # Whole cents are exact as doubles, so equal revenue mixes produce identical profiles.
        cents = F.coalesce(F.col("revenues")[category_index], F.lit(0)) * 100
        return ratio(cents, F.col("total_revenue") * 100)

    profile = F.transform(
        F.sequence(F.lit(1), F.lit(category_indices.count()).cast("long")),
        compute_share,
    )
    return store_revenues.select("store_id", "total_revenue", profile.alias("profile"))
