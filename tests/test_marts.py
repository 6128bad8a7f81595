"""Test cleaning, marts and dashboard metrics against hand-calculated values for three stores."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.rows import (
    RECEIVED_AT,
    raw,
    make_sale,
    get_sample_rows,
    silver,
    collect_sorted_rows,
)
from tillhouse.datasets import PRODUCTS, SALES, STORES
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.marts import dashboard, revenue
from tillhouse.operators.cleaning import clean


@pytest.fixture(scope="module")
def sales(spark):
    return silver(spark, SALES, get_sample_rows(SALES))


@pytest.fixture(scope="module")
def stores(spark):
    return silver(spark, STORES, get_sample_rows(STORES))


@pytest.fixture(scope="module")
def products(spark):
    return silver(spark, PRODUCTS, get_sample_rows(PRODUCTS))


def collect_in_report_order(mart, *columns):
    return [
        row[1:]
        for row in collect_sorted_rows(
            cast_decimals_to_double(mart), "sort_position", *columns
        )
    ]


def test_unparseable_values_become_null_without_dropping_rows(stores, products):
    assert collect_sorted_rows(stores, "store_id", "opening_year", "floor_area_m2") == [
        ("ST001", 1999, 3000),
        ("ST002", None, 450),
        ("ST003", 2010, 600),
    ]
    assert ("PR0003", None, None) in collect_sorted_rows(
        products, "product_id", "price_eur", "is_private_label"
    )


def test_invalid_duplicate_does_not_replace_valid_record(sales):
    dates = dict(collect_sorted_rows(sales, "transaction_id", "order_date"))
    assert sorted(dates) == [f"TX00000{number}" for number in (1, 2, 3, 4, 5, 8)]
    assert (dates["TX000004"], dates["TX000008"]) == (None, date(2024, 2, 1))


def test_deduplication_keeps_latest_and_breaks_ties_by_smallest_typed_value(spark):
    later = RECEIVED_AT + timedelta(microseconds=1)
    duplicates = [make_sale(1, quantity=1), make_sale(1, quantity=5, received_at=later)]
    duplicates += [
        make_sale(2, quantity=10),
        make_sale(2, quantity=9),
        make_sale(2, quantity="n/a"),
    ]
    for rows in (duplicates, duplicates[::-1]):
        cleaned_df = clean(raw(spark, SALES, rows).repartition(3), SALES)
        assert collect_sorted_rows(cleaned_df, "transaction_id", "quantity") == [
            ("TX000001", 5),
            ("TX000002", 9),
        ]


def test_cleaning_is_idempotent(sales, products):
    assert collect_sorted_rows(clean(sales, SALES)) == collect_sorted_rows(sales)
    assert collect_sorted_rows(clean(products, PRODUCTS)) == collect_sorted_rows(
        products
    )


def test_enrichment_does_not_drop_or_duplicate_sales(sales, stores, products):
    enriched_df = revenue.enrich_sales(sales, stores, products)
    assert collect_sorted_rows(enriched_df, *sales.columns) == collect_sorted_rows(
        sales
    )


def test_store_mart_and_kpis(sales, stores):
    mart = revenue.build_store_mart(revenue.aggregate_sales(sales, "store_id"), stores)
    columns = ["store_id", "total_revenue", "transactions", "avg_ticket"]
    assert collect_in_report_order(
        revenue.sort_by_revenue(mart, "store_id"), *columns
    ) == [
        ("ST001", 20.0, 3, 6.67),
        ("ST002", 5.0, 2, 2.5),
        ("ST999", 3.0, 1, 3.0),
    ]
    assert collect_in_report_order(dashboard.rank_stores(mart), "total_revenue") == [
        (3.0,),
        (5.0,),
        (20.0,),
    ]
    assert collect_sorted_rows(
        cast_decimals_to_double(dashboard.build_kpi_summary(mart))
    ) == [(28.0, 6, 3, 4.06, 4.67)]


def test_category_mart_and_revenue_shares(sales, products):
    mart = revenue.build_category_mart(
        revenue.aggregate_sales(sales, "product_id"), products
    )
    assert collect_in_report_order(
        revenue.sort_by_revenue(mart, "category"), *mart.columns
    ) == [
        ("Bread & Cake", 10.0, 5, 1),
        ("Dairy", 10.0, 5, 1),
        (None, 8.0, 5, 2),
    ]
    assert collect_sorted_rows(dashboard.compute_category_share(mart), "share") == [
        (8 / 28,),
        (10 / 28,),
        (10 / 28,),
    ]


def test_month_mart_and_monthly_series(sales):
    mart = revenue.build_month_mart(revenue.aggregate_sales(sales, "year", "month"))
    assert collect_in_report_order(revenue.sort_chronological(mart), *mart.columns) == [
        (None, None, 4.0, 1),
        (2024, 1, 13.0, 2),
        (2024, 2, 11.0, 2),
        (2025, 1, 0.0, 1),
    ]
    series = collect_in_report_order(
        dashboard.build_monthly_series(mart), "year", "period"
    )
    assert series == [(2024, "01"), (2024, "02"), (2025, "01")]


def test_product_mart_and_top_products(sales, products):
    mart = revenue.build_product_mart(
        revenue.aggregate_sales(sales, "product_id"), products
    )
    ranked_df = revenue.sort_by_revenue(mart, "product_id")
    assert collect_in_report_order(
        ranked_df, "product_id", "total_revenue", "units_sold"
    ) == [
        ("PR0001", 10.0, 5),
        ("PR0002", 10.0, 5),
        ("PR9999", 4.0, 1),
        ("PR9998", 3.0, 3),
        (None, 1.0, 1),
    ]
    top_product_df = cast_decimals_to_double(dashboard.top_products(mart, 1))
    assert collect_sorted_rows(top_product_df) == [(1, "Milk", "Dairy", 2.0, 10.0, 5)]
