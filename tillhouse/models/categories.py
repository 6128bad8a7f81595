"""Naive Bayes classifier that predicts product categories from names and attributes.

The model consists only of counts, so a product's own label can be excluded by subtraction. This
gives leave-one-out predictions for every labelled product from a single fit.

The prior, the attributes and the most frequent words are shared by much of the catalogue. Their
counts are broadcast, so only a product's less frequent words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise_name
from tillhouse.operators.joins import (
    MOST_BROADCAST_ROWS,
    broadcast_if_small,
    join_groups,
)
from tillhouse.runtime import checkpoint, materialise, repartition_for_parallelism

# Smoothing pseudocount per feature, distributed across categories according to their priors.
_PRIOR_PRODUCTS = 1.0
# Constant feature present on every product. Its counts are the category sizes.
_ANY_PRODUCT = "any product"


def predict_product_category(products: DataFrame) -> DataFrame:
    """Return each product's recorded category, predicted category and ``confidence``."""
    featurised = checkpoint(
        repartition_for_parallelism(products, "product_id").select(
            "product_id", "category", _build_features().alias("all")
        )
    )
    features = featurised.select(
        "product_id", "category", F.explode("all").alias("feature")
    )
    counts = materialise(
        features.groupBy("feature", F.col("category").alias("label")).count()
    )
    class_sizes = counts.filter(
        (F.col("feature") == _ANY_PRODUCT) & F.isnotnull("label")
    ).select("label", F.col("count").alias("size"))
    num_classes, num_labelled = class_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    per_label = F.collect_list(
        F.when(F.isnotnull("label"), F.struct("label", "count", "size"))
    )
    model = checkpoint(
        counts.join(broadcast_if_small(class_sizes), "label", "left")
        .groupBy("feature")
        .agg(per_label.alias("per_label"), F.sum("count").alias("group_size"))
    )
    max_broadcast_features = MOST_BROADCAST_ROWS // max(num_classes, 1)

    held_out_count = F.col("category").eqNullSafe(F.col("label")).cast("int")
    prior = (F.col("size") - held_out_count) / (
        num_labelled - F.isnotnull("category").cast("int")
    )
    # Measured relative to a feature unseen in the category, so only observed features need a row.
    log_ratio = F.log1p((F.col("count") - held_out_count) / (_PRIOR_PRODUCTS * prior))
    scores = (
        join_groups(features, model, "feature", max_broadcast_features)
        .select("product_id", "category", F.inline("per_label"))
        .filter(F.col("count") > held_out_count)
        .groupBy("product_id", "label")
        .agg(
            (F.max(F.ln(prior)) + F.sum(log_ratio.cast("decimal(18,12)"))).alias(
                "score"
            )
        )
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("product_id")))
    predictions = (
        scores.withColumn("odds", odds)
        .groupBy("product_id")
        .agg(
            F.min_by("label", F.struct(-F.col("score"), "label")).alias(
                "predicted_category"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return featurised.drop("all").join(predictions, "product_id", "left")


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled products and the prediction accuracy."""
    is_correct = F.col("category").eqNullSafe(F.col("predicted_category"))
    return predictions.dropna(subset="category").agg(
        F.count("*").alias("labelled"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def _build_features() -> Column:
    """Build an array of a product's distinct name tokens, price bucket and other attributes."""
    name = normalise_name(F.coalesce("product_name", F.lit("")))
    tokens = F.array_remove(F.split(name, " "), "")
    attributes = F.array(
        F.lit(_ANY_PRODUCT),
        _tag_feature("price", F.floor(F.log2("price_eur") * 2)),
        _tag_feature("own brand", F.col("is_private_label")),
        _tag_feature("weight", F.col("weight_gram")),
    )
    return F.array_compact(F.array_union(tokens, attributes))


def _tag_feature(prefix: str, value: Column) -> Column:
    """Prefix a value, preserving nulls. The space prevents collisions with name tokens."""
    return F.concat(F.lit(f"{prefix} "), value.cast("string"))
