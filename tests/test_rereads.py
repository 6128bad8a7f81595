"""Test how often updates scan the batch and existing rows, and how they handle edge cases."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    RECEIVED_AT,
    LATER_RECEIVED_AT,
    raw,
    make_sale,
    collect_sorted_rows,
)
from tests.workload import profile_query
from tillhouse.datasets import SALES
from tillhouse.operators import joins
from tillhouse.operators.cleaning import clean
from tillhouse.plans.upsert import replace_rows, upsert
from tillhouse.runtime import materialise
from tillhouse.sources.tables import Table
from tillhouse.streaming.ledger import SalesLedger

ROW_COUNT = 2000

# Synthetic edge cases: missing keys, null values, duplicates, and stale and invalid updates.
EXISTING_SALES = [make_sale(number) for number in range(1, 6)]
EDGE_CASE_BATCH = [
    make_sale(0, transaction_id=None),
    make_sale(0, transaction_id=None),
    make_sale(0, transaction_id=""),
    make_sale(1),
    make_sale(
        2,
        order_date=None,
        product_id=None,
        revenue_eur=7,
        received_at=LATER_RECEIVED_AT,
    ),
    make_sale(
        2,
        order_date=None,
        product_id=None,
        revenue_eur=7,
        received_at=LATER_RECEIVED_AT,
    ),
    make_sale(3, revenue_eur=9, received_at=RECEIVED_AT - timedelta(days=1)),
    make_sale(4, revenue_eur=-1, received_at=LATER_RECEIVED_AT),
    make_sale(6, revenue_eur=4),
    make_sale(6, revenue_eur=3),
    make_sale(7, revenue_eur=5),
    make_sale(7, revenue_eur=None, received_at=LATER_RECEIVED_AT),
    make_sale(8, store_id=None),
]
EXPECTED_CHANGES = [
    ("TX000002", "updated", 7),
    ("TX000002", "withdrawn", 2),
    ("TX000006", "inserted", 3),
    ("TX000007", "inserted", 5),
    ("TX000008", "inserted", 2),
]


@pytest.fixture(params=[1, 10_000], ids=["bloom filter", "hashes"])
def either_sieve(request, monkeypatch) -> None:
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", request.param)


@pytest.fixture
def batches(spark, monkeypatch) -> list:
    """Return two batches over the broadcast limit. The second has duplicates and corrections."""
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 100)
    first, second = (
        [make_sale(start + n) for n in range(ROW_COUNT)] for start in (0, ROW_COUNT)
    )
    corrections = [
        row | {"revenue_eur": 1, "received_at": LATER_RECEIVED_AT}
        for row in first[::200]
    ]
    batch_rows = (first, second + second[::200] + corrections)
    return [materialise(raw(spark, SALES, rows).coalesce(1)) for rows in batch_rows]


def test_ledger_scans_batch_five_times_and_existing_rows_once(spark, tmp_path, batches):
    ledger = SalesLedger(spark, str(tmp_path / "ledger"))
    ledger.post(batches[0], 0)
    profile = profile_query(spark, lambda _: ledger.post(batches[1], 1))
    assert len(profile.rows) == ROW_COUNT + 20
    assert profile.scanned_rows - len(profile.rows) < 6.5 * ROW_COUNT


@pytest.mark.usefixtures("either_sieve")
def test_ledger_handles_edge_cases_and_empty_batch(spark, tmp_path):
    ledger = SalesLedger(spark, str(tmp_path / "ledger"))
    ledger.post(raw(spark, SALES, EXISTING_SALES), 0)
    assert ledger.post(raw(spark, SALES, []), 1).isEmpty()
    changes = ledger.post(raw(spark, SALES, EDGE_CASE_BATCH), 2)
    assert (
        collect_sorted_rows(changes, SALES.key, "action", "revenue_eur")
        == EXPECTED_CHANGES
    )


def test_upsert_filters_batch_once_for_duplicates_and_corrections(spark, lake, batches):
    upsert(lake.silver(SALES), batches[0].limit(1), SALES)
    profile = profile_query(
        spark, lambda _: upsert(lake.silver(SALES), batches[1], SALES)
    )
    assert len(profile.rows) == ROW_COUNT + 11
    assert profile.scanned_rows - len(profile.rows) < 7.5 * ROW_COUNT


@pytest.mark.usefixtures("either_sieve")
def test_upsert_handles_edge_cases_and_empty_batch(spark, lake):
    table = lake.silver(SALES)
    upsert(table, raw(spark, SALES, EXISTING_SALES), SALES)
    assert upsert(table, raw(spark, SALES, []), SALES).isEmpty()
    changes = upsert(table, raw(spark, SALES, EDGE_CASE_BATCH), SALES)
    assert (
        collect_sorted_rows(changes, SALES.key, "action", "revenue_eur")
        == EXPECTED_CHANGES
    )
    full_refresh_df = clean(raw(spark, SALES, EXISTING_SALES + EDGE_CASE_BATCH), SALES)
    assert collect_sorted_rows(table.read().drop("ingested_at")) == collect_sorted_rows(
        full_refresh_df
    )


def test_upsert_compares_keys_as_strings(spark, lake):
    for amount, received_at in ((1, RECEIVED_AT), (5, LATER_RECEIVED_AT)):
        rows = [
            make_sale(0, transaction_id=n, revenue_eur=amount, received_at=received_at)
            for n in (9, 10)
        ]
        int_key_df = raw(spark, SALES, rows).withColumn(
            SALES.key, F.col(SALES.key).cast("int")
        )
        upsert(lake.silver(SALES), int_key_df, SALES)
    assert collect_sorted_rows(lake.silver(SALES).read(), SALES.key, "revenue_eur") == [
        ("10", 5),
        ("9", 5),
    ]


@pytest.mark.usefixtures("either_sieve")
def test_insert_only_partition_is_scanned_once_and_keeps_existing_rows(spark, tmp_path):
    df = spark.range(10 * ROW_COUNT).withColumn("month", F.when(F.col("id") >= 600, 1))
    is_delete = F.col("id").between(1, 500)
    is_insert = F.col("id") == ROW_COUNT
    df = df.withColumn("key", F.nullif("id", F.lit(0)))
    table = Table(spark, str(tmp_path / "table"), ["month"])
    table.overwrite(df.filter(~is_insert))
    deletes, inserts = (
        materialise(df.filter(condition)) for condition in (is_delete, is_insert)
    )

    def replace_and_read(_):
        replace_rows(table, deletes, inserts, ["key"])
        return table.read()

    profile = profile_query(spark, replace_and_read)
    assert profile.rows == sorted(collect_sorted_rows(df.filter(~is_delete)), key=repr)
    assert profile.scanned_rows - len(profile.rows) < 1.5 * len(profile.rows)
