"""Histogram-based anomaly scoring of sales for loss prevention.

Each feature of a sale is binned. Its surprisal is the log ratio of the most common bin's frequency
to its own bin's frequency, within the same category, store or whole chain. The anomaly score is the
sum of the surprisals, so typical sales score near 0 and every score can be attributed to features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENT_METHODS
from tillhouse.functions.money import ratio
from tillhouse.functions.text import lower_ascii, trim_ascii
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialise

# Pseudo-count that smooths each store or category histogram towards the chain-wide distribution.
_PRIOR_SALES = 50
# Numeric bins are clipped to +/- _BAND_LIMIT. The sentinel bins lie outside that range.
_BAND_LIMIT = 40
_NON_POSITIVE_BAND = 98
_MISSING_BAND = 99
# Recorded revenue within this tolerance of the unrounded expected amount is treated as correct.
_ROUNDING_TOLERANCE_EUR = 0.016


class _AnomalyFeature(NamedTuple):
    name: str
    context: str
    band: Column


def score_sales_anomalies(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each sale's ``anomaly_score``, ``main_reason`` and per-feature surprisals."""
    features = _build_features()
    output_cols = [
        "transaction_id",
        "store_id",
        "product_id",
        "order_date",
        "revenue_eur",
    ]
    known_stores = stores.select("store_id", F.lit(1).alias("store_found"))
    enriched = lookup(
        lookup(sales, known_stores, "store_id"),
        products.select("product_id", "category", "price_eur"),
        "product_id",
    )
    binned = materialise(
        enriched.select(
            *output_cols,
            F.coalesce("category", F.lit("")).alias("in_category"),
            F.nvl2("store_found", "store_id", F.lit("")).alias("in_store"),
            F.lit("").alias("in_chain"),
            *(
                F.nvl(feat.band, F.lit(_MISSING_BAND)).cast("byte").alias(feat.name)
                for feat in features
            ),
        )
    )
    model = materialise(_compute_surprisals(binned, features))

    scored = binned
    for feat in features:
        bin_scores = model.filter(F.col("aspect") == feat.name).select(
            "context", "band", "surprise"
        )
        join_keys = [feat.context, feat.name]
        scored = scored.join(
            bin_scores.toDF(*join_keys, f"{feat.name}_surprise"), join_keys
        )
    scores = {feat.name: F.col(f"{feat.name}_surprise") for feat in features}
    max_score = F.greatest(*scores.values())
    reasons = (
        F.when((score == max_score) & (score > 0), name)
        for name, score in scores.items()
    )
    return scored.select(
        *output_cols,
        sum(scores.values()).alias("anomaly_score"),
        F.coalesce(*reasons).alias("main_reason"),
        *scores.values(),
    )


def _build_features() -> list[_AnomalyFeature]:
    price, quantity, discount, revenue = (
        F.col(name).cast("double")
        for name in ("unit_price_eur", "quantity", "discount_pct", "revenue_eur")
    )
    expected = price * quantity * (1 - discount)
    # A missing price, quantity or discount is already scored by its own feature.
    is_consistent = expected.isNull() | (
        F.abs(revenue - expected) < _ROUNDING_TOLERANCE_EUR
    )
    revenue_bin = F.when(is_consistent, 0).otherwise(
        _log_band(ratio(revenue, expected), 8)
    )
    method = lower_ascii(trim_ascii(F.col("payment_method")))
    return [
        _AnomalyFeature(
            "price", "in_category", _log_band(ratio(price, F.col("price_eur")), 2)
        ),
        _AnomalyFeature("quantity", "in_category", _log_band(quantity, 1)),
        _AnomalyFeature(
            "discount",
            "in_store",
            F.when(discount.isNotNull(), _clip_band(discount * 20)),
        ),
        _AnomalyFeature(
            "payment",
            "in_store",
            F.array_position(F.lit(list(PAYMENT_METHODS)), method),
        ),
        _AnomalyFeature("revenue", "in_chain", revenue_bin),
        _AnomalyFeature("store", "in_chain", F.col("store_found")),
    ]


def _log_band(value: Column, bins_per_doubling: int) -> Column:
    bin_idx = _clip_band(F.log2(value) * bins_per_doubling)
    return F.when(value > 0, bin_idx).when(value <= 0, _NON_POSITIVE_BAND)


def _clip_band(value: Column) -> Column:
    return F.greatest(F.least(F.rint(value), F.lit(_BAND_LIMIT)), F.lit(-_BAND_LIMIT))


def _compute_surprisals(
    binned: DataFrame, features: list[_AnomalyFeature]
) -> DataFrame:
    """Compute the smoothed ``surprise`` for each observed ``aspect``, ``context`` and ``band``."""
    observations = [
        F.struct(
            F.lit(feat.name).alias("aspect"),
            F.col(feat.context).alias("context"),
            F.col(feat.name).alias("band"),
        )
        for feat in features
    ]
    unpivoted = binned.select(F.inline(F.array(*observations)))
    count = F.col("count")
    context_window = Window.partitionBy("aspect", "context")
    chain_share = (
        F.sum(count).over(Window.partitionBy("aspect", "band")) / binned.count()
    )
    return (
        unpivoted.groupBy("aspect", "context", "band")
        .count()
        .withColumn("smoothed", count + _PRIOR_SALES * chain_share)
        .withColumn(
            "surprise", F.ln(F.max("smoothed").over(context_window) / F.col("smoothed"))
        )
    )
