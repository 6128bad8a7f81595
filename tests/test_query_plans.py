"""Check physical plans for the optimisations that keep jobs efficient on large, skewed data."""

from __future__ import annotations

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import raw, make_sale
from tillhouse.analytics import queries as analytics
from tillhouse.datasets import SALES
from tillhouse.marts import queries as marts
from tillhouse.marts.revenue import join_products
from tillhouse.models.categories import predict_product_category
from tillhouse.operators.cleaning import clean
from tillhouse.operators.joins import build_key_filter
from tillhouse.plans.seeding import store_silver
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources
from tillhouse.sources.raw import DataFolder


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, small_dir, plan):
    plan_text = plan(DataFolder(spark, small_dir).silver(SALES))
    assert plan_text.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan_text


def test_query_prunes_unused_columns(spark, small_dir, plan):
    plan_text = plan(quality.daily_volume_alerts(spark, small_dir))
    assert not re.search(
        "quantity|unit_price_eur|discount_pct|payment_method", plan_text
    )


def test_revenue_by_month_has_no_join(spark, small_dir, plan):
    assert "Join" not in plan(marts.revenue_by_month(spark, small_dir))


def test_top_n_queries_apply_limit_per_partition_first(spark, small_dir, plan):
    assert "TakeOrderedAndProject" in plan(marts.top_products(spark, small_dir))
    assert "row_number(), 11, Partial" in plan(
        analytics.top_products_per_store(spark, small_dir)
    )


@pytest.mark.parametrize(
    "scan",
    [
        sources.csv_scan,
        sources.json_scan,
        quality.infer_column_types,
        quality.schema_check,
    ],
)
def test_files_are_read_once_and_parsed_in_the_jvm(spark, small_dir, plan, scan):
    plan_text = plan(scan(spark, small_dir))
    assert plan_text.count("FileScan") == 1
    assert "Python" not in plan_text


@pytest.mark.usefixtures("as_on_a_cluster")
def test_category_model_filters_out_common_features_before_shuffle(
    spark, small_dir, plan
):
    plan_text = plan(predict_product_category(DataFolder(spark, small_dir).products()))
    assert re.search(
        r"Exchange hashpartitioning\(_key_hash.*\n.*\n.*BroadcastHash.*LeftAnti",
        plan_text,
    )
    assert re.search(r"BroadcastHashJoin \[feature.*Inner", plan_text)


def test_key_range_is_pushed_down_to_sorted_files(spark, small_dir, lake, plan):
    store_silver(DataFolder(spark, small_dir), lake, [SALES])
    batch = raw(spark, SALES, [make_sale(900_001), make_sale(900_009)])
    plan_text = plan(build_key_filter(batch, SALES.key)(lake.silver(SALES).read()))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_id,TX900001\)", plan_text
    )
    keys = pq.read_table(urlparse(lake.silver(SALES).read().inputFiles()[0]).path)[
        SALES.key
    ]
    assert keys.to_pylist() == sorted(keys.to_pylist())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query", [marts.enrich_sales, marts.revenue_cube, analytics.sales_at_list_price]
)
def test_dimension_joins_do_not_force_broadcast(spark, small_dir, plan, query):
    assert not re.search("Broadcast|Cartesian", plan(query(spark, small_dir)))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_join_splits_hot_product_when_products_are_not_broadcast(
    spark, medium_dir, plan, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    data = DataFolder(spark, medium_dir)
    skewed_key = F.when(F.col("month") % 3 == 0, "PR0001").otherwise(
        F.col("product_id")
    )
    joined_df = join_products(
        data.sales().withColumn("product_id", skewed_key), data.products()
    )
    joined_df.toArrow()
    assert "skew=true" in plan(joined_df)


def test_reading_selected_months_prunes_partitions(spark, small_dir, lake, plan):
    store_silver(DataFolder(spark, small_dir), lake, [SALES])
    plan_text = plan(lake.silver(SALES).read(["year=2024/month=2"]))
    assert "DataFilters: []" in plan_text and "PartitionFilters: []" not in plan_text


def test_revenue_is_parsed_once_per_row_after_key_filtering(spark, tmp_path, plan):
    raw(spark, SALES, [make_sale(1), make_sale(1), make_sale(2)]).write.parquet(
        f"{tmp_path}/sales"
    )
    plan_text = plan(
        clean(spark.read.parquet(f"{tmp_path}/sales"), SALES, keys_first=True)
    )
    plan_nodes = [
        line
        for line in plan_text.splitlines()
        if re.search(r"cast\(revenue_eur|HashJoin", line)
    ]
    assert ["HashJoin" in node for node in plan_nodes] == [False, True, False, True]
