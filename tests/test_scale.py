"""Test shuffle volume when changes exceed the broadcast limit, and per-task row counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import raw, make_sale, collect_sorted_rows
from tests.workload import (
    SALES_COUNT,
    profile_query,
    with_small_tasks,
    write_retail_data,
)
from tillhouse.datasets import SALES
from tillhouse.operators import joins
from tillhouse.operators.cleaning import clean
from tillhouse.plans.rollback import with_rollback_action
from tillhouse.plans.upsert import upsert
from tillhouse.registry import discover_queries
from tillhouse.runtime import materialise
from tillhouse.sources import tables
from tillhouse.sources.raw import DataFolder
from tillhouse.streaming.ledger import SalesLedger

QUERIES = discover_queries()

# Maximum shuffle volume per query, as a multiple of one full shuffle of the sales table.
SHUFFLE_LIMITS = {
    "stream_clean_sales": 3,
    "merge_new_deliveries": 2,
    "roll_back_load": 3.5,
    "csv_export": 1.8,
    "nightly_delivery_run": 2.5,
    "stream_top_products": 2,
    "enrich_sales": 2.5,
    "refresh_gold_incrementally": 2.8,
    "conflicting_duplicates": 1,
}

SORTING_QUERIES = [
    "month_restatement",
    "clean_sales",
    "latest_sales_copies",
    "column_profile",
    "recomputed_revenue",
    "net_revenue_audit",
    "stratified_sales_sample",
    "unusual_quantities",
    "stream_store_revenue",
]


@pytest.fixture(scope="module")
def chain_dir(spark, tmp_path_factory) -> str:
    return write_retail_data(spark, tmp_path_factory.mktemp("chain"))


@pytest.fixture(scope="module")
def one_shuffle(spark, chain_dir) -> int:
    return profile_query(spark, QUERIES["clean_sales"], chain_dir).shuffled_bytes


@pytest.mark.parametrize("name", SHUFFLE_LIMITS)
def test_results_match_and_shuffle_is_bounded_above_broadcast_limit(
    spark, chain_dir, one_shuffle, configure, monkeypatch, name
):
    expected = sorted(collect_sorted_rows(QUERIES[name](spark, chain_dir)), key=repr)
    # Only the stores table is small enough to broadcast at this threshold.
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 100)
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 0)
    profile = profile_query(spark, QUERIES[name], chain_dir)
    assert profile.rows == expected
    assert profile.shuffled_bytes / one_shuffle < SHUFFLE_LIMITS[name]


@pytest.mark.parametrize("most_rows", [1, 100, 10_000])
def test_key_filter_splits_rows_without_false_negatives(spark, monkeypatch, most_rows):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_rows)
    df = spark.range(20_000).withColumn(
        "key", F.nullif(F.col("id").cast("string"), F.lit("0"))
    )
    key_filter = joins.KeyMembershipFilter(df.filter("id % 10 = 0").select("key"))
    candidates, unmatched = (
        collect_sorted_rows(fn(df), "id")
        for fn in (key_filter.passing, key_filter.others)
    )
    assert sorted(candidates + unmatched) == collect_sorted_rows(df, "id")
    assert all(row_id % 10 for (row_id,) in unmatched)
    assert most_rows == 1 or len(candidates) < 2_500


def test_keys_first_deduplication_matches_default(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    sales = DataFolder(spark, awkward_dir).raw(SALES)
    assert collect_sorted_rows(
        clean(sales, SALES, keys_first=True)
    ) == collect_sorted_rows(clean(sales, SALES))


def test_ledger_shuffles_only_keys_when_batch_saturates_key_filter(
    spark, chain_dir, tmp_path, one_shuffle, monkeypatch
):
    sales = DataFolder(spark, chain_dir).raw(SALES)
    in_second_batch = F.col(SALES.key).endswith("7")
    ledger = SalesLedger(spark, str(tmp_path / "ledger"))
    ledger.post(sales.filter(~in_second_batch), 0)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    profile = profile_query(
        spark, lambda _: ledger.post(sales.filter(in_second_batch), 1)
    )
    assert len(profile.rows) == SALES_COUNT / 10
    assert profile.shuffled_bytes < one_shuffle / 2


def test_repeated_upserts_compact_small_files(spark, lake):
    for number in range(3):
        upsert(lake.silver(SALES), raw(spark, SALES, [make_sale(number)]), SALES)
    silver_df = lake.silver(SALES).read()
    assert (silver_df.count(), len(silver_df.inputFiles())) == (3, 1)


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_rows_per_task_are_bounded_for_large_tables(spark, chain_dir, name):
    profile = profile_query(with_small_tasks(spark), QUERIES[name], chain_dir)
    assert profile.rows == sorted(
        collect_sorted_rows(QUERIES[name](spark, chain_dir)), key=repr
    )
    assert profile.task_rows < SALES_COUNT / 2


def test_session_config_is_unchanged_for_small_tables_or_finer_partitioning(
    spark, chain_dir
):
    tuned_session = with_small_tasks(spark)
    tuned_session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    tuned_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    tuned_session.conf.set("spark.sql.shuffle.partitions", "500")
    for session in (spark, tuned_session):
        original_conf = session.conf.getAll
        DataFolder(session, chain_dir).raw(SALES)
        assert session.conf.getAll == original_conf


@pytest.mark.parametrize("most_rows", [100, 10_000])
def test_rollback_report_shuffles_only_rolled_back_sales(
    spark, chain_dir, one_shuffle, monkeypatch, most_rows
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_rows)
    raw_sales = DataFolder(spark, chain_dir).raw(SALES)
    in_load = F.weekofyear("received_at") == 49
    before, after = (
        materialise(clean(df, SALES)) for df in (raw_sales, raw_sales.filter(~in_load))
    )
    profile = profile_query(
        spark, lambda _: with_rollback_action(before.filter(in_load), after)
    )
    assert profile.rows == sorted(
        collect_sorted_rows(with_rollback_action(before, after)), key=repr
    )
    assert sorted(row[:2] for row in profile.rows) == collect_sorted_rows(
        before, SALES.key, "revenue_eur"
    )
    assert {row[-1] for row in profile.rows} == {"unchanged", "reverted", "deleted"}
    assert profile.shuffled_bytes < one_shuffle / 4


def test_sales_are_shuffled_once_when_products_exceed_broadcast_threshold(
    spark, chain_dir, one_shuffle, configure
):
    expected = sorted(
        collect_sorted_rows(QUERIES["enrich_sales"](spark, chain_dir)), key=repr
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    profile = profile_query(spark, QUERIES["enrich_sales"], chain_dir)
    assert profile.rows == expected
    assert profile.shuffled_bytes / one_shuffle < 1.6
