"""Tests for lakehouse operations: nightly loads, rollbacks, extra columns and the dashboard."""

from __future__ import annotations

import gzip
import shutil
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.faults import stopped_before_moving_to
from tests.lakes import populate_all_layers, populate_silver, collect_sales_and_marts
from tests.rows import (
    RECEIVED_AT,
    LATER_RECEIVED_AT,
    LOADED_AT,
    raw,
    make_sale,
    collect_sorted_rows,
)
from tillhouse.datasets import SALES, STORES
from tillhouse.governance.catalog import register_catalog
from tillhouse.marts.serving import serve_dashboard
from tillhouse.plans.extras import read_extra_values, load_with_extras
from tillhouse.plans.incremental import apply_sales_batch
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.nightly import run_inbox
from tillhouse.plans.rollback import roll_back_load
from tillhouse.plans.silver import build_silver
from tillhouse.plans.upsert import upsert
from tillhouse.quality.completeness import get_latest_load_times
from tillhouse.quality.health import check_table_health
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.raw import CSV_FILES_SCHEMA

SALES_HEADER = "transaction_id,order_date,revenue_eur\n"
PENDING_FILES = {
    "sales/new.csv": f"{SALES_HEADER}TX000020,2024-07-01,100\nTX000021,2024-07-01,-1\ntrailer\n",
    "sales/late/fix.CSV": f"{SALES_HEADER}TX000001,2024-01-05,11\n",
    "sales/app.jsonl.gz": '{"transaction_id": "TX000022", "revenue_eur": 1000}',
    "products/moved.csv": "product_id,category\nPR0002,Dairy\n",
    "sales/empty.csv": "",
    "sales/header.csv": SALES_HEADER,
    "sales/prose.json": "not JSON",
    "sales/sheet.xlsx": "cells",
    "returns/other.csv": f"{SALES_HEADER}TX000030,2024-07-01,5\n",
}


@pytest.fixture
def inbox(tmp_path) -> str:
    for name, text in PENDING_FILES.items():
        path = tmp_path / "the inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
        )
    return str(tmp_path / "the inbox")


def query_catalog_revenue(
    spark, table: str = "retail.sales", column: str = "revenue_eur"
):
    """Return the sum of a catalog table's column, or None on AnalysisException."""
    try:
        return spark.table(table).agg(F.sum(column)).first()[0]
    except AnalysisException:
        return None


def test_retried_nightly_run_loads_or_reports_every_file(spark, lake, inbox):
    register_catalog(populate_all_layers(lake))
    with stopped_before_moving_to("opened/year=2024/month=7"):
        run_inbox(inbox, lake, LOADED_AT)
    assert query_catalog_revenue(spark) is None

    report = run_inbox(inbox, lake, LOADED_AT)
    assert {
        path.rpartition("/")[2]: reason for path, reason in collect_sorted_rows(report)
    } == {
        "empty.csv": "empty",
        "header.csv": "no data line of a known dataset",
        "prose.json": "only malformed lines",
        "sheet.xlsx": "neither CSV nor JSON",
        "other.csv": "not in a dataset's folder",
    }
    assert query_catalog_revenue(spark) == 1129
    categories = spark.table("analytics.revenue_by_category")
    assert collect_sorted_rows(categories, "category", "total_revenue") == [
        (None, 1119),
        ("Dairy", 10),
    ]
    assert collect_sorted_rows(
        lake.deliveries(SALES).read(), "line_no", "transaction_id"
    ) == [
        (1, None),
        (1, "TX000022"),
        (2, "TX000001"),
        (2, "TX000020"),
        (3, "TX000021"),
        (4, "trailer"),
    ]
    assert collect_sorted_rows(lake.quarantine(SALES).read(), "line_no") == [
        (1,),
        (3,),
        (4,),
    ]

    before_rebuild = collect_sales_and_marts(lake)
    build_silver(lake, LOADED_AT)
    assert collect_sales_and_marts(lake) == before_rebuild


@pytest.mark.parametrize(
    "step",
    ["/opened", "opened/year=2024/month=7", "silver/sales", "gold/revenue_by_month"],
)
def test_catalog_never_exposes_partial_writes(spark, lake, step):
    def query_revenue_totals() -> set:
        mart_total = query_catalog_revenue(
            spark, "analytics.revenue_by_month", "total_revenue"
        )
        return {query_catalog_revenue(spark), mart_total}

    register_catalog(populate_all_layers(lake))
    assert query_revenue_totals() == {28}
    batch = raw(
        spark,
        SALES,
        [make_sale(9), make_sale(10, order_date="2024-07-01", revenue_eur=98)],
    )
    with stopped_before_moving_to(step):
        apply_sales_batch(lake, "july", batch)
    assert None in query_revenue_totals() <= {None, 28, 128}
    (failed_check,) = (
        check_table_health(spark, lake.tables()).filter("status = 'ERROR'").collect()
    )
    assert "unfinished" in failed_check.detail
    with pytest.raises(RuntimeError, match="unfinished"):
        register_catalog(lake)

    apply_sales_batch(lake, "july", batch)
    assert query_revenue_totals() == {128}


def test_failed_move_leaves_catalog_unchanged(spark, lake):
    register_catalog(populate_all_layers(lake))
    with stopped_before_moving_to("silver/sales", for_good=False):
        upsert(lake.silver(SALES), raw(spark, SALES, [make_sale(9)]), SALES)
    assert query_catalog_revenue(spark) == 28


@pytest.mark.parametrize("step", ["opened/year=2024/month=1", "gold/running_totals"])
def test_rollback_matches_lakehouse_built_without_the_load(spark, lake, tmp_path, step):
    load_end = LATER_RECEIVED_AT + timedelta(hours=1)
    bad_rows = [
        make_sale(number, order_date="2024-09-09", received_at=LATER_RECEIVED_AT)
        for number in (1, 2, 30)
    ]
    good_rows = [
        make_sale(2, revenue_eur=7, received_at=load_end),
        make_sale(31, received_at=load_end),
    ]
    expected = collect_sales_and_marts(
        populate_all_layers(Lakehouse.at(spark, str(tmp_path / "spared")), good_rows)
    )
    bronze_files = (
        populate_all_layers(lake, bad_rows + good_rows)
        .bronze(SALES)
        .read()
        .inputFiles()
    )

    with stopped_before_moving_to(step):
        roll_back_load(lake, LATER_RECEIVED_AT, load_end, LOADED_AT)
    for _ in range(2):
        roll_back_load(lake, LATER_RECEIVED_AT, load_end, LOADED_AT)
        assert collect_sales_and_marts(lake) == expected
    build_silver(lake, LOADED_AT)
    assert collect_sales_and_marts(lake) == expected
    assert lake.bronze(SALES).read().inputFiles() == bronze_files


def test_extra_columns_allow_any_name_and_match_source_files(spark, lake):
    def load_csv_files(*contents: str) -> None:
        files = [
            (file_id, "path", RECEIVED_AT, text, "stores")
            for file_id, text in enumerate(contents)
        ]
        load_with_extras(
            create_local_dataframe(spark, files, CSV_FILES_SCHEMA), lake, LOADED_AT
        )

    header = "store_id,Till,till,,a.`b c,É,é,file_id,ingested_at,unused"
    load_csv_files(
        f"{header}\nST001,1,2,3,4,5,6,7,8,\nST002,,,,,,,,,",
        "store_id,region\nST002,north",
    )
    assert collect_sorted_rows(
        read_extra_values(lake), "record_key", "column_name", "value", "file_id"
    ) == [
        ("ST001", "a.`b c", "4", 0),
        ("ST001", "file_id", "7", 0),
        ("ST001", "till", "1", 0),
        ("ST001", "É", "5", 0),
        ("ST001", "é", "6", 0),
        ("ST002", None, None, 0),
    ]
    load_csv_files("store_id,region\nST002,north")
    silver_df = lake.silver(STORES).read()
    assert silver_df.columns == [*STORES.silver_columns, "file_id", "line_no", "region"]


def test_dashboard_requires_all_four_marts_and_no_other_tables(spark, lake, tmp_path):
    populate_all_layers(lake)
    mart_dirs = sorted((tmp_path / "lake" / "gold").glob("revenue_by_*"))
    serving_dir = tmp_path / "served"
    for mart_dir in mart_dirs:
        with pytest.raises(FileNotFoundError, match="no mart"):
            serve_dashboard(spark, str(serving_dir))
        shutil.copytree(mart_dir, serving_dir / mart_dir.name)
    panels = serve_dashboard(spark, str(serving_dir))
    assert all("/served/" in path for path in panels.inputFiles())
    assert ("kpi", 1, "total_revenue", 28) in collect_sorted_rows(
        panels, *panels.columns[:4]
    )


def test_reports_latest_load_time_per_dataset(spark, lake):
    later_loaded_at = datetime(2024, 7, 1, tzinfo=UTC)
    upsert(
        populate_silver(lake).silver(SALES),
        raw(spark, SALES, [make_sale(9)]),
        SALES,
        later_loaded_at,
    )
    load_times = {
        name: time.astimezone(UTC)
        for name, _, time in collect_sorted_rows(get_latest_load_times(lake))
    }
    assert load_times == {
        "sales": later_loaded_at,
        "stores": LOADED_AT,
        "products": LOADED_AT,
    }
