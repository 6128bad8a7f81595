"""Test full refreshes, merges and incremental batches under reruns, interruptions and reordering."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.faults import stopped_before_moving_to
from tests.lakes import populate_silver, collect_sales_and_marts
from tests.rows import (
    RECEIVED_AT,
    LATER_RECEIVED_AT,
    LOADED_AT,
    SAMPLE_CSV_BY_DATASET,
    raw,
    make_sale,
    collect_sorted_rows,
)
from tillhouse.datasets import SALES, STORES
from tillhouse.plans.bronze import ingest_bronze
from tillhouse.plans.deliveries import merge_deliveries
from tillhouse.plans.gold import build_gold
from tillhouse.plans.incremental import list_applied_batches, apply_sales_batch
from tillhouse.plans.layers import MARTS, Lakehouse
from tillhouse.plans.refresh import (
    RevenueMismatchError,
    check_revenue,
    summarise_layers,
    refresh,
)
from tillhouse.plans.silver import build_silver
from tillhouse.plans.upsert import upsert
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.folders import LandingZone
from tillhouse.sources.raw import CSV_FILES_SCHEMA

SUMMARY = [
    ("bronze", "products", 5, None),
    ("bronze", "sales", 11, None),
    ("bronze", "stores", 5, None),
    ("gold", "revenue_by_category", 3, 28),
    ("gold", "revenue_by_month", 4, 28),
    ("gold", "revenue_by_product", 5, 28),
    ("gold", "revenue_by_store", 3, 28),
    ("silver", "products", 3, None),
    ("silver", "sales", 6, 28),
    ("silver", "stores", 3, None),
]

# These corrections leave a month, a store and a product without sales, null out a product's only
# remaining quantity, and include no-op updates.
CORRECTIONS = [
    make_sale(3, order_date="2024-01-31", received_at=LATER_RECEIVED_AT),
    make_sale(5, revenue_eur="7.00", received_at=LATER_RECEIVED_AT),
    make_sale(
        4,
        order_date=None,
        product_id="PR9999",
        quantity=None,
        received_at=LATER_RECEIVED_AT,
    ),
    make_sale(2, revenue_eur="99.00", received_at=RECEIVED_AT - timedelta(days=1)),
    make_sale(8, revenue_eur="-1.00", received_at=LATER_RECEIVED_AT),
    make_sale(9, order_date="2024-03-01"),
]


@pytest.fixture
def landing(tmp_path):
    for dataset, text in SAMPLE_CSV_BY_DATASET.items():
        folder = tmp_path / "landing" / dataset.name
        folder.mkdir(parents=True)
        (folder / "delivery.csv").write_text(text, newline="\r\n")
    return LandingZone(str(tmp_path / "landing"))


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    lake = populate_silver(
        Lakehouse.at(spark, str(tmp_path_factory.mktemp("rebuilt"))), CORRECTIONS
    )
    build_gold(lake)
    return collect_sales_and_marts(lake)


def test_each_stage_reports_table_metrics(landing, lake, caplog):
    columns = collect_sorted_rows(ingest_bronze(landing, lake))
    assert ("sales", "transaction_id", 1, "string", 11, 10) in columns
    assert collect_sorted_rows(build_silver(lake, LOADED_AT)) == [
        ("products", 5, 1, 0, 1, 3, True),
        ("sales", 11, 1, 3, 1, 6, True),
        ("stores", 5, 1, 0, 1, 3, True),
    ]
    assert caplog.text.count("cleaning removed rows") == 3
    assert ("revenue_by_store", 3, 28, 6, None) in collect_sorted_rows(build_gold(lake))


def test_ingest_quarantines_malformed_lines_and_loads_valid_rows(
    landing, lake, tmp_path, caplog
):
    # Simulate malformed input: unclosed quotes, decimal commas and a truncated line.
    lines = [",".join(map(str, make_sale(number).values())) for number in range(100)]
    lines[9], lines[20] = lines[9].replace("ST", '"ST'), lines[20].replace(
        "2.00", "3,49"
    )
    lines[30], lines[40] = lines[30].replace("PR", '"PR'), lines[40][:20]
    csv_path = tmp_path / "landing" / "sales" / "delivery.csv"
    csv_path.write_text("\n".join([",".join(SALES.columns), *lines]))
    ingest_bronze(landing, lake)
    assert lake.bronze(SALES).read().filter("revenue_eur = '2.00'").count() == 96
    malformed_rows = collect_sorted_rows(
        lake.damaged(SALES).read(), "damaged_line", "damaged_file"
    )
    assert [line for line, _ in malformed_rows] == [
        lines[number] for number in (9, 20, 30, 40)
    ]
    assert all(path.endswith("sales/delivery.csv") for _, path in malformed_rows)
    assert "4 damaged lines of sales" in caplog.text

    csv_path.write_text(SAMPLE_CSV_BY_DATASET[SALES])
    ingest_bronze(landing, lake)
    assert lake.damaged(SALES).read().isEmpty()


def test_refresh_is_idempotent(landing, lake):
    refresh(landing, lake, loaded_at=LOADED_AT)
    first_result = collect_sales_and_marts(lake)
    refresh(landing, lake, loaded_at=LOADED_AT)
    assert collect_sales_and_marts(lake) == first_result
    assert collect_sorted_rows(summarise_layers(lake)) == SUMMARY


def test_bronze_schema_inference_does_not_change_gold(landing, lake):
    refresh(LandingZone(landing.path, infer_types=True), lake)
    assert dict(lake.bronze(SALES).read().dtypes)["revenue_eur"] == "double"
    assert collect_sorted_rows(summarise_layers(lake)) == SUMMARY


def test_interrupted_refresh_resumes_from_failed_stage(landing, lake):
    with stopped_before_moving_to("silver/sales"):
        refresh(landing, lake, run_id="monday")
    assert not any(lake.gold(mart).exists() for mart in MARTS)
    bronze_files = lake.bronze(STORES).read().inputFiles()
    refresh(landing, lake, run_id="monday")
    assert lake.bronze(STORES).read().inputFiles() == bronze_files
    assert collect_sorted_rows(summarise_layers(lake)) == SUMMARY


def test_revenue_check_detects_stale_marts(spark, lake):
    build_gold(populate_silver(lake))
    check_revenue(lake)
    upsert(lake.silver(SALES), raw(spark, SALES, [make_sale(9)]), SALES)
    with pytest.raises(RevenueMismatchError):
        check_revenue(lake)


def test_upsert_rewrites_only_changed_partitions(spark, lake, rebuilt):
    table = populate_silver(lake).silver(SALES)
    files_before = set(table.read().inputFiles())
    upsert(table, raw(spark, SALES, CORRECTIONS), SALES, LOADED_AT)
    files_after = set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == rebuilt[0]
    assert [path.split("/")[-2] for path in files_before & files_after] == ["month=2"]

    assert upsert(table, raw(spark, SALES, CORRECTIONS), SALES).isEmpty()
    assert set(table.read().inputFiles()) == files_after


def test_interrupted_merge_recovers_and_quarantines_each_invalid_line_once(spark, lake):
    def make_files_df(file_id: int, text: str):
        return create_local_dataframe(
            spark,
            [(file_id, "path", LATER_RECEIVED_AT, text, "sales")],
            CSV_FILES_SCHEMA,
        )

    csv_files = make_files_df(
        1, "transaction_id,revenue_eur\nTX000001,1.50\nTX000020,n/a\ntrailer\n"
    )
    json_files = make_files_df(
        1, '{"transaction_id": "TX000021", "revenue_eur": 5}\n{"revenue_eur": 1}'
    )
    populate_silver(lake)
    merge_deliveries(lake, SALES, json_files=json_files)
    with stopped_before_moving_to("opened/year=2024/month=1"):
        merge_deliveries(lake, SALES, csv_files)
    assert lake.silver(SALES).read().count() == 7
    merge_deliveries(lake, SALES, csv_files)

    on_disk_df = spark.read.parquet(lake.silver(SALES).path)
    revenue = dict(collect_sorted_rows(on_disk_df, "transaction_id", "revenue_eur"))
    assert (len(revenue), revenue["TX000001"], revenue["TX000021"]) == (7, 1.5, 5)
    assert collect_sorted_rows(
        lake.quarantine(SALES).read(), "source", "line_no", "reason", "line"
    ) == [
        ("csv", 3, "unreadable_revenue", "TX000020,n/a"),
        ("csv", 4, "malformed", "trailer"),
        ("json", 2, "null_key", '{"revenue_eur": 1}'),
    ]


@pytest.mark.parametrize(
    "step",
    [
        "ready-partitions",
        "2024/month=3",
        "gold/running_totals",
        "gold/revenue_by_month",
    ],
)
def test_replaying_interrupted_batch_matches_full_rebuild(spark, lake, rebuilt, step):
    build_gold(populate_silver(lake))
    batch = raw(spark, SALES, CORRECTIONS)
    with stopped_before_moving_to(step):
        apply_sales_batch(lake, "first", batch, LOADED_AT)
    assert list_applied_batches(lake) == []
    for _ in range(2):
        apply_sales_batch(lake, "first", batch, LOADED_AT)
    assert list_applied_batches(lake) == ["first"]
    assert collect_sales_and_marts(lake) == rebuilt


def test_out_of_order_batches_update_marts_incrementally(
    spark, lake, rebuilt, monkeypatch
):
    build_gold(populate_silver(lake))
    monkeypatch.delattr("tillhouse.plans.gold.rebuild_marts")
    apply_sales_batch(lake, "second", raw(spark, SALES, CORRECTIONS[2:]), LOADED_AT)
    apply_sales_batch(lake, "first", raw(spark, SALES, CORRECTIONS[:3]), LOADED_AT)
    assert collect_sales_and_marts(lake) == rebuilt


def test_rebuild_after_interrupted_batch_does_not_double_count(spark, lake, rebuilt):
    build_gold(populate_silver(lake))
    with stopped_before_moving_to("running_totals/ready-table"):
        apply_sales_batch(lake, "first", raw(spark, SALES, CORRECTIONS[:2]), LOADED_AT)
    build_gold(lake)
    apply_sales_batch(lake, "second", raw(spark, SALES, CORRECTIONS[2:]), LOADED_AT)
    assert list_applied_batches(lake) == ["second"]
    apply_sales_batch(lake, "first", raw(spark, SALES, CORRECTIONS[:2]), LOADED_AT)
    assert list_applied_batches(lake) == ["first", "second"]
    assert collect_sales_and_marts(lake) == rebuilt


def test_batches_can_be_reapplied_after_silver_rebuild(spark, lake, rebuilt):
    for _ in range(2):
        assert list_applied_batches(populate_silver(lake)) == []
        apply_sales_batch(lake, "first", raw(spark, SALES, CORRECTIONS), LOADED_AT)
    assert collect_sales_and_marts(lake) == rebuilt
