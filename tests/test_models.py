"""Test that models satisfy their invariants, outperform naive baselines and avoid data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, select
from tests.rows import make_sale, get_sample_rows, silver, collect_sorted_rows
from tillhouse.datasets import PRODUCTS, SALES, STORES
from tillhouse.models import anomalies, baseline, categories, demand, queries, segments
from tillhouse.models.recommendations import recommend_assortment
from tillhouse.sources.raw import DataFolder


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(spark, medium_dir) -> DataFolder:
    return DataFolder(spark, medium_dir)


def test_forecast_includes_actual_and_last_observed_units(spark, data_dir):
    rows = select(
        data_dir,
        """SELECT store_id, category, week, quantity, order_date
           FROM demand JOIN silver_stores USING (store_id) JOIN silver_products USING (product_id)
           WHERE category IS NOT NULL""",
    )
    end_exclusive = max(row["order_date"] for row in rows) + timedelta(1)
    holdout_start = end_exclusive - timedelta(end_exclusive.weekday(), weeks=4)
    units = Counter()
    for row in rows:
        units[row["store_id"], row["category"], row["week"]] += row["quantity"]
    expected = {
        (
            *series,
            week,
            units[*series, week],
            units[*series, holdout_start - timedelta(7)],
        )
        for *series, sale_week in units
        if sale_week < holdout_start
        for week in (holdout_start + timedelta(weeks=n) for n in range(4))
    }
    forecast = collect_sorted_rows(queries.demand_forecast(spark, data_dir))
    assert [row[:5] for row in forecast] == sorted(expected)
    assert all(0 <= row[5] < math.inf for row in forecast)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_outperforms_naive_baseline(request, spark, folder):
    errors = queries.forecast_errors(spark, request.getfixturevalue(folder)).first()
    assert errors.model_squared_error < 0.8 * errors.naive_squared_error


def test_forecast_does_not_leak_holdout_data(data):
    def forecast(sales):
        return demand.forecast_demand(sales, data.stores(), data.products()).drop(
            "actual_units"
        )

    expected_df = forecast(data.sales())
    is_holdout = F.col("order_date") >= expected_df.agg(F.min("week_start")).first()[0]
    inflated_quantity = F.when(is_holdout, F.col("quantity") * 9).otherwise(
        F.col("quantity")
    )
    assert_same_rows(
        forecast(data.sales().withColumn("quantity", inflated_quantity)), expected_df
    )


def test_expected_revenue_matches_iterative_proportional_fitting(spark, data_dir):
    cells = select(
        data_dir,
        """SELECT product_id, year, month, sum(revenue_eur)::DOUBLE AS revenue FROM silver_sales
           WHERE product_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING revenue > 0""",
    )
    cells = sorted(tuple(cell.values()) for cell in cells)
    revenue = np.array([cell[3] for cell in cells])
    margins = (
        [cell[0] + "." for cell in cells],
        [cell[1] * 12 + cell[2] for cell in cells],
    )
    expected = np.ones(len(cells))
    for index in [
        np.unique(margin, return_inverse=True)[1] for margin in margins
    ] * 500:
        expected *= (np.bincount(index, revenue) / np.bincount(index, expected))[index]

    actual = collect_sorted_rows(queries.product_month_baseline(spark, data_dir))
    assert [row[:4] for row in actual] == cells
    assert [row[4] for row in actual] == pytest.approx(expected, rel=1e-9)


def make_monthly_sales(spark, cells):
    def format_month_start(month: int) -> str:
        return f"{1800 + month // 12}-{month % 12 + 1:02}-01"

    rows = [
        make_sale(
            number,
            product_id=product,
            order_date=format_month_start(month),
            revenue_eur=amount,
        )
        for number, (product, month, amount) in enumerate(cells)
    ]
    return silver(spark, SALES, rows)


@pytest.fixture
def passes():
    """Yield a spy that counts the baseline's aggregation passes over the products."""
    original_method = baseline._Spread._sum_over_products
    with mock.patch.object(
        baseline._Spread, original_method.__name__, autospec=True
    ) as spy:
        spy.side_effect = original_method
        yield spy


@pytest.mark.parametrize("strays", [0, 1000])
def test_baseline_converges_with_sparsely_connected_months(spark, passes, strays):
    # The product-month graph is acyclic, so the observed revenue is the only solution.
    chain = [
        (f"link{m}", m + step, (0.01, 0.9)[step])
        for m in range(1, 9)
        for step in (0, 1)
    ]
    cells = [*chain, *((f"giant{m}", m, 10 ** (m % 5 + 1)) for m in range(1, 13))]
    cells += [(f"stray{m}", 20 + 2 * m, 2) for m in range(strays)]
    actual = baseline.compute_product_month_baseline(make_monthly_sales(spark, cells))
    assert [row.performance for row in actual.collect()] == pytest.approx(
        [1] * len(cells), rel=1e-7
    )
    assert passes.call_count <= 48


def test_baseline_matches_marginals_when_outlier_months_share_regular_products(
    spark, passes
):
    cells = [(f"P{p}", m, 50 + p * m % 37) for p in range(20) for m in range(p % 5, 24)]
    cells += [(f"P{m * k % 20}", 30 + m, 1 + m % 3) for m in range(700) for k in (1, 7)]
    actual = baseline.compute_product_month_baseline(
        make_monthly_sales(spark, cells)
    ).toPandas()
    for margin in (["product_id"], ["year", "month"]):
        sums = actual.astype({"revenue": float}).groupby(margin).sum(numeric_only=True)
        assert list(sums.expected_revenue) == pytest.approx(
            list(sums.revenue), rel=1e-10
        )
    assert passes.call_count <= 60


def test_every_store_is_assigned_to_nearest_centroid(spark, data_dir):
    revenue = defaultdict(Counter)
    known_store_sales_sql = (
        "SELECT * FROM enrich_sales SEMI JOIN silver_stores USING (store_id)"
    )
    for row in select(data_dir, known_store_sales_sql):
        if row["category"] and row["revenue_eur"]:
            revenue[row["store_id"]][row["category"]] += row["revenue_eur"]
    features = sorted(
        {category for amounts in revenue.values() for category in amounts}
    )
    stores = sorted(revenue)
    profiles = np.array(
        [
            [revenue[s][feature] / revenue[s].total() for feature in features]
            for s in stores
        ]
    )

    result = queries.store_segments(spark, data_dir)
    store_ids, totals, segment_ids, distances = zip(
        *collect_sorted_rows(result), strict=True
    )
    assert list(store_ids) == stores
    assert totals == pytest.approx([revenue[store].total() for store in stores])
    assert list(dict.fromkeys(segment_ids)) == [1, 2, 3, 4, 5]
    centroids = np.array(
        [profiles[np.equal(segment_ids, n)].mean(axis=0) for n in range(1, 6)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[range(len(stores)), np.array(segment_ids) - 1]
    )
    assert distances == pytest.approx(distance_matrix.min(axis=1), abs=1e-6)
    assert_same_rows(queries.store_segments(spark, data_dir), result)


@pytest.mark.parametrize(
    ("sold", "expected"),
    [
        (["PR0001", "PR0001", "PR0001"], [1, 1, 1]),
        (["PR0002", "PR0001", "PR0002"], [1, 2, 1]),
    ],
)
def test_segment_count_is_capped_at_distinct_profile_count(spark, sold, expected):
    sales = [
        make_sale(n, store_id=f"ST00{n}", product_id=product, revenue_eur=n * 1.1)
        for n, product in enumerate(sold, start=1)
    ]
    actual = segments.segment_stores(
        silver(spark, SALES, sales),
        silver(spark, STORES, get_sample_rows(STORES)),
        silver(spark, PRODUCTS, get_sample_rows(PRODUCTS)),
    )
    assert [row[2:] for row in collect_sorted_rows(actual)] == [
        (segment, 0) for segment in expected
    ]


def test_segmentation_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_ITERATIONS", 1)
    monkeypatch.setattr(segments, "_MOST_STARTS", 2)
    with pytest.raises(RuntimeError, match="settled"):
        queries.store_segments(spark, small_dir)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_category_accuracy_on_held_out_labels(spark, data_root, scale, least):
    assert (
        queries.category_accuracy(spark, f"{data_root}/{scale}").first().accuracy
        >= least
    )


def test_prediction_ignores_own_label_and_ascii_case(spark, small_dir):
    products = DataFolder(spark, small_dir).products()
    is_test_product = F.col("product_id") == "PR0001"

    def predict(label, transform_name=F.col):
        relabelled = F.when(is_test_product, F.lit(label)).otherwise(F.col("category"))
        modified_df = products.withColumns(
            {"category": relabelled, "product_name": transform_name("product_name")}
        )
        return (
            categories.predict_product_category(modified_df)
            .where(is_test_product)
            .drop("category")
        )

    unlabelled = predict(None).toArrow()
    assert_same_rows(predict("Frozen"), unlabelled)
    assert_same_rows(
        predict("Unheard of", lambda c: F.translate(c, "aeo", "AEO")), unlabelled
    )


def test_predictions_are_null_only_without_training_data(spark):
    rows = [{"product_id": "PR0001", "category": "Dairy"}, {"product_id": "PR0002"}]
    assert collect_sorted_rows(
        categories.predict_product_category(silver(spark, PRODUCTS, rows))
    ) == [
        ("PR0001", "Dairy", None, None),
        ("PR0002", None, "Dairy", 1.0),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "medium_dir"])
def test_recommendations_are_top_scoring_unsold_products(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    formats = {
        row["store_id"]: row["format"] for row in select(data_dir, "FROM silver_stores")
    }
    catalogue = select(data_dir, "SELECT product_id, category FROM silver_products")
    rows = select(
        data_dir,
        """SELECT store_id, product_id, category, revenue_eur
           FROM silver_sales JOIN silver_stores USING (store_id)
           JOIN silver_products USING (product_id)""",
    )
    sold_pairs = {(row["store_id"], row["product_id"]) for row in rows}
    store_category_counts = Counter((row["store_id"], row["category"]) for row in rows)
    store_counts, category_counts = (
        Counter(row[key] for row in rows) for key in ("store_id", "category")
    )
    revenue = Counter()
    for row in rows:
        revenue[row["product_id"]] += row["revenue_eur"]

    @cache
    def estimate_category_share(store, category) -> float:
        peers = [
            peer
            for peer in store_counts
            if formats[store] and formats[peer] == formats[store]
        ]
        reference_stores = (
            [store] if store in store_counts else peers or list(store_counts)
        )
        share = (
            sum(store_counts[peer] for peer in reference_stores)
            / len(reference_stores)
            / len(rows)
        )
        observed = sum(
            store_category_counts[peer, category] for peer in reference_stores
        ) / len(reference_stores)
        return share * ((observed + 10) / (share * category_counts[category] + 10))

    expected = []
    for store in sorted(formats):
        scores = [
            (
                -float(revenue[product]) * estimate_category_share(store, category),
                product,
            )
            for product, category in map(dict.values, catalogue)
            if (store, product) not in sold_pairs
        ]
        expected += [
            (store, n, product) for n, (_, product) in enumerate(sorted(scores)[:10], 1)
        ]
    actual = queries.assortment_recommendations(spark, data_dir)
    assert (
        collect_sorted_rows(actual, "store_id", "sort_position", "product_id")
        == expected
    )


def test_recommendations_outperform_popularity_baseline_on_holdout(data):
    holdout_condition = F.pmod(F.xxhash64("store_id", "product_id"), F.lit(5)) == 0
    sales = (
        data.sales()
        .dropna(subset=["store_id", "product_id"])
        .withColumn("hidden", holdout_condition)
    )
    holdout_revenue = Counter()
    train_pairs = set()
    popularity = Counter()
    rows = collect_sorted_rows(sales, "store_id", "product_id", "revenue_eur", "hidden")
    for store, product, amount, is_holdout in rows:
        if is_holdout:
            holdout_revenue[store, product] += amount
        else:
            train_pairs.add((store, product))
            popularity[product] += amount

    recommendations_df = recommend_assortment(
        sales.where("NOT hidden"), data.stores(), data.products()
    )
    recommended_pairs = collect_sorted_rows(
        recommendations_df, "store_id", "product_id"
    )
    baseline_pairs = []
    for store in {store for store, _ in recommended_pairs}:
        candidates = [(store, product) for product, _ in popularity.most_common()]
        baseline_pairs += [pair for pair in candidates if pair not in train_pairs][:10]
    assert sum(holdout_revenue[pair] for pair in recommended_pairs) > sum(
        holdout_revenue[pair] for pair in baseline_pairs
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    # Inject one synthetic anomaly per reason.
    overrides_by_reason = {
        "price": {"unit_price_eur": "0.20", "revenue_eur": "0.20"},
        "quantity": {"quantity": 80, "revenue_eur": "160.00"},
        "discount": {"discount_pct": "0.9", "revenue_eur": "0.20"},
        "payment": {"payment_method": "cash"},
        "revenue": {"revenue_eur": "0"},
        "store": {"store_id": "ST999"},
    }
    rows = [
        make_sale(n, **overrides)
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    rows += [
        make_sale(n, quantity=n % 2 + 1, revenue_eur=2 * (n % 2 + 1))
        for n in range(100, 500)
    ]
    rows += [
        make_sale(n, store_id="ST002", payment_method="cash") for n in range(500, 900)
    ]
    scores_df = anomalies.score_sales_anomalies(
        silver(spark, SALES, [*rows, {"transaction_id": "TX000099", "revenue_eur": 0}]),
        silver(spark, STORES, get_sample_rows(STORES)),
        silver(spark, PRODUCTS, get_sample_rows(PRODUCTS)),
    )
    _, scores, reasons = zip(
        *collect_sorted_rows(
            scores_df, "transaction_id", "anomaly_score", "main_reason"
        )
    )
    assert len(scores) == len(rows) + 1
    assert reasons[:6] == tuple(overrides_by_reason)
    assert min(scores[:7]) > 2 and max(scores[7:]) < 1.5
