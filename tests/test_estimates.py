"""Test that sketch and sample estimates stay within their documented error bounds."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import select
from tillhouse.analytics import queries, sketches


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir) -> list[dict]:
    return select(data_dir, "SELECT * FROM enrich_sales")


def assert_best_sellers(actual, exact_counts: Counter) -> None:
    monthly_counts = Counter()
    for (year, month, _), count in exact_counts.items():
        monthly_counts[year, month] += count
    rows_by_key = {(row.year, row.month, row.product_id): row for row in actual}
    assert len(rows_by_key) == len(actual)
    assert all(
        key in rows_by_key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_counts[key[:2]]
    )
    for key, row in rows_by_key.items():
        assert row.month_transactions == monthly_counts[key[:2]]
        assert exact_counts[key] >= 0.004 * row.month_transactions
        assert (
            abs(row.transactions_estimate - exact_counts[key])
            <= 0.001 * row.month_transactions
        )


def test_distinct_product_estimates_are_within_error_bounds(spark, data_dir, sales):
    groups = defaultdict(list)
    for sale in sales:
        store = sale["store_id"]
        year = sale["year"]
        month = sale["month"]
        if store and year and sale["product_id"]:
            groups["store_month", store, year, month].append(sale["product_id"])
            groups["store", store, None, None].append(sale["product_id"])
            groups["month", None, year, month].append(sale["product_id"])
            groups["total", None, None, None].append(sale["product_id"])

    actual = queries.approx_products_sold(spark, data_dir).collect()
    assert {row[:4]: row.transactions for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    errors = [
        (abs(row.products_estimate - (n := len(set(groups[row[:4]])))), n)
        for row in actual
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert (
        statistics.mean(error <= max(0.05 * exact, 2) for error, exact in errors)
        >= 0.99
    )


def test_ticket_quantiles_are_within_rank_error(spark, data_dir, sales):
    groups = defaultdict(list)
    for sale in sales:
        groups[sale["category"], sale["year"], sale["month"]].append(
            sale["revenue_eur"]
        )

    actual = queries.approx_ticket_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.transactions for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        amounts = groups[row[:3]]
        for name, quantile in sketches.TICKET_QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts) / len(amounts)
                <= quantile + 0.005
            )
            assert (
                sum(amount <= row[name] for amount in amounts) / len(amounts)
                >= quantile - 0.005
            )


def test_best_seller_estimates_are_within_error_bounds(spark, data_dir, sales):
    keys = [(sale["year"], sale["month"], sale["product_id"]) for sale in sales]
    actual = queries.approx_best_sellers(spark, data_dir).collect()
    assert_best_sellers(actual, Counter(key for key in keys if all(key)))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket, row_id = F.col("id") % 4000, F.col("id")
    product = (
        F.when(bucket < 1320, -1)
        .when(bucket < 1720, -2 - bucket % 20)
        .when(bucket < 2020, -100 - bucket % 20)
        .otherwise(row_id)
    )
    sales = spark.range(0, 400_000, 1, 6).select(
        product.cast("string").alias("product_id"),
        F.lit("2024-01-05").cast("date").alias("order_date"),
        F.lit(2024).alias("year"),
        F.lit(1).alias("month"),
    )
    exact_counts = sales.groupBy("year", "month", "product_id").count().collect()
    actual = sketches.estimate_best_sellers(sales).collect()
    assert len(actual) == 21
    assert_best_sellers(actual, Counter({row[:3]: row[3] for row in exact_counts}))


def test_stratified_sample_estimates_total_revenue(spark, data_dir, sales):
    strata = defaultdict(list)
    for sale in sales:
        strata[sale["store_id"]].append(sale["revenue_eur"])
    sample = queries.stratified_sales_sample(spark, data_dir).collect()
    sample_sizes = Counter(row.store_id for row in sample)

    variance = 0
    for store, amounts in strata.items():
        n, k = len(amounts), sample_sizes[store]
        assert k == min(n, max(10, math.ceil(n / 50)))
        variance += n * (n - k) / k * statistics.variance(amounts) if n > k else 0
    estimate = sum(row.revenue_eur * row.sample_weight for row in sample)
    assert abs(estimate - sum(map(sum, strata.values()))) <= 5 * math.sqrt(variance)
