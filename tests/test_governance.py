"""Test catalog registration, SQL access, data dictionary validation and table health checks."""

from __future__ import annotations

from datetime import UTC

import pytest

from tests.rows import raw, make_sale, get_sample_rows, silver, collect_sorted_rows
from tillhouse.datasets import DATASETS, PRODUCTS, SALES, STORES
from tillhouse.governance import catalog, dictionary
from tillhouse.plans.gold import build_gold
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.silver import build_silver
from tillhouse.plans.upsert import upsert
from tillhouse.quality.health import summarise_health, check_table_health
from tillhouse.sources.raw import LOAD_TIME
from tillhouse.sources.tables import Table


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lakehouse:
    lake = Lakehouse.at(
        spark, str(tmp_path_factory.mktemp("built") / 'the chain\'s "lake"')
    )
    for dataset in DATASETS:
        lake.bronze(dataset).overwrite(raw(spark, dataset, get_sample_rows(dataset)))
    build_silver(lake, LOAD_TIME)
    build_gold(lake)
    catalog.register_catalog(lake)
    return lake


def test_catalog_registration_is_idempotent(spark, built):
    def describe_stores():
        return spark.sql("DESCRIBE EXTENDED retail.stores").collect()

    spark.range(1).createOrReplaceTempView("scratch")
    tables = collect_sorted_rows(catalog.list_tables(spark))
    metadata = describe_stores()
    catalog.register_catalog(built)
    assert (collect_sorted_rows(catalog.list_tables(spark)), describe_stores()) == (
        tables,
        metadata,
    )
    assert len(tables) == 7
    assert tables[-1] == (
        "retail",
        "stores",
        "data_analyst,data_engineer,logistics",
        "Each store's place, format and floor area",
        3,
    )


@pytest.mark.usefixtures("built")
def test_every_registered_column_has_a_description(spark):
    for entry in catalog.ENTRIES:
        columns = spark.catalog.listColumns(f"{entry.schema}.{entry.name}")
        assert all(column.description for column in columns)


def test_register_table_syncs_added_and_emptied_partitions(spark, lake):
    entry = catalog.CatalogEntry(
        "default", "moving_sales", "A \\ and a '", ("auditor",)
    )
    for day in ("2024-02-01", "2024-01-01"):
        upsert(
            lake.silver(SALES), raw(spark, SALES, [make_sale(1, order_date=day)]), SALES
        )
        catalog.register_table(entry, lake.silver(SALES))
    assert collect_sorted_rows(spark.table("moving_sales"), "year", "month") == [
        (2024, 1)
    ]
    assert spark.catalog.getTable("moving_sales").description == entry.description


def test_register_table_does_not_replace_unrelated_table(spark, built):
    spark.range(3).write.saveAsTable("their_stores")
    entry = catalog.CatalogEntry("default", "their_stores", "Stores", ("auditor",))
    with pytest.raises(ValueError, match="belongs to something else"):
        catalog.register_table(entry, built.silver(STORES))
    assert spark.table("their_stores").count() == 3


@pytest.mark.usefixtures("built")
@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE retail.stores",
        "INSERT INTO retail.stores SELECT * FROM retail.stores",
        "WITH s AS (SELECT * FROM retail.stores) INSERT INTO retail.stores SELECT * FROM s",
        "SELECT 1); DROP TABLE retail.stores; (SELECT 1",
    ],
)
def test_run_query_is_read_only(spark, statement):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        catalog.run_query(spark, statement)
    query = "WITH s AS (SELECT * FROM retail.stores) SELECT count(*) FROM s;"
    assert collect_sorted_rows(catalog.run_query(spark, query)) == [(3,)]


def test_every_violation_is_stored(spark, tmp_path):
    sales = [
        make_sale(1),
        make_sale(2, store_id="st001", discount_pct="1.5"),
        make_sale(3, payment_method=None),
    ]
    violations = Table(spark, str(tmp_path / "violations"))
    summary = dictionary.validate(
        silver(spark, SALES, sales),
        silver(
            spark,
            STORES,
            [*get_sample_rows(STORES), {"store_id": "ST004", "format": "kiosk"}],
        ),
        silver(spark, PRODUCTS, get_sample_rows(PRODUCTS)),
        violations,
    )
    assert ("payment_listed", 2, 0, 1, None, True) in collect_sorted_rows(summary)
    assert collect_sorted_rows(violations.read()) == [
        ("discount_in_range", "TX000002", "1.5000"),
        ("format_listed", "ST004", "kiosk"),
        ("store_known", "TX000002", "st001"),
    ]


def test_health_check_continues_after_table_errors(spark, built, tmp_path):
    Table(spark, str(tmp_path / "corrupt")).overwrite(spark.range(5))
    # Simulate a corrupt Parquet file.
    next((tmp_path / "corrupt").glob("*.parquet")).write_text("scribbles")
    (tmp_path / "hollow").mkdir()
    Table(spark, str(tmp_path / "empty")).overwrite(spark.range(0))

    layers = {
        "missing": "bronze",
        "corrupt": "silver",
        "hollow": "silver",
        "empty": "gold",
    }
    faulty_tables = [
        (layer, name, Table(spark, str(tmp_path / name)))
        for name, layer in layers.items()
    ]
    checks = check_table_health(spark, [*faulty_tables, *built.tables()])
    results = checks.collect()
    assert [row.status for row in results] == ["ERROR"] * 3 + ["EMPTY"] + ["OK"] * 10
    assert all(0 < len(row.detail) <= 80 and row.row_count == 0 for row in results[:4])
    loads = [
        (r.layer, r.table_name, r.latest_load.astimezone(UTC))
        for r in results
        if r.latest_load
    ]
    assert loads == [("silver", "sales", LOAD_TIME)]
    assert collect_sorted_rows(summarise_health(checks)) == [
        ("all", 14, 10, 1, 3, 48, False),
        ("bronze", 4, 3, 0, 1, 21, False),
        ("gold", 5, 4, 1, 0, 15, True),
        ("silver", 5, 3, 0, 2, 12, False),
    ]


def test_health_check_detects_corrupt_pages_with_valid_footer(spark, tmp_path):
    table = Table(spark, str(tmp_path / "worn"))
    table.overwrite(spark.range(0, 1000, numPartitions=1))
    (part_file,) = (tmp_path / "worn").glob("*.parquet")
    # Simulate page corruption in a copy, which has no checksum file to trigger a checksum error.
    content = part_file.read_bytes()
    part_file.with_name("copy.parquet").write_bytes(
        content[:4] + b"\xff" * 500 + content[504:]
    )
    assert table.read().count() == 2000
    assert (
        check_table_health(spark, [("silver", "worn", table)]).first().status == "ERROR"
    )
