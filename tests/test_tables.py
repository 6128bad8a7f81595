"""Stored tables lose no data when a write is rejected, fails or is interrupted."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.faults import stopped_before_moving_to
from tests.rows import collect_sorted_rows
from tillhouse.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialise,
    create_workspace,
    releasing_scratch,
    get_shared_folder,
)
from tillhouse.sources.retention import RetentionPolicy
from tillhouse.sources.tables import BatchLog, SchemaMismatch, Table

OLD_ROWS = [(None, "undated"), (1, "january"), (2, "february"), (3, "march")]
NEW_ROWS = [(2, "leap"), (4, "april")]
REPLACED_PARTITIONS = ["month=2", "month=3", "month=4"]
SWAP_STEPS = [
    "opened/month=2",
    "/month=3",
    "opened/_table.json",
    "_finished",
    "lake/months",
]


@pytest.fixture
def months(spark):
    return lambda rows: create_local_dataframe(spark, rows, "month int, name string")


@pytest.fixture
def table(spark, tmp_path, months):
    months_table = Table(
        spark, str(tmp_path / "it's a lake" / "months"), partition_by=["month"]
    )
    months_table.overwrite(months(OLD_ROWS))
    return months_table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwritten_table_is_readable_as_plain_directory(
    spark, tmp_path, months, file_format
):
    table = Table(spark, str(tmp_path / "months"), file_format=file_format)
    table.overwrite(months(OLD_ROWS))
    table.overwrite(months(NEW_ROWS).select("name", "month"))
    assert (
        collect_sorted_rows(spark.read.format(file_format).load(table.path)) == NEW_ROWS
    )


def test_table_can_be_overwritten_from_itself_and_emptied(table):
    table.overwrite(table.read().filter("month = 1"))
    assert collect_sorted_rows(table.read()) == [(1, "january")]
    table.overwrite(table.read().limit(0))
    assert table.read().dtypes == [("month", "int"), ("name", "string")]
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["month", "name", "1 AS till"], "unexpected column till"),
        (["month"], "missing column name"),
        (["string(month) AS month", "name"], "column month is string, not int"),
        (["month", "name", "name"], "repeated column name"),
    ],
)
def test_overwrite_rejects_schema_mismatch(table, months, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        table.overwrite(months(NEW_ROWS).selectExpr(*columns))
    assert collect_sorted_rows(table.read()) == OLD_ROWS


def test_failed_write_preserves_existing_rows(table, tmp_path):
    failing_expr = F.when(F.col("month") == 3, F.raise_error("disk full")).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(table.read().withColumn("name", failing_expr))
    assert collect_sorted_rows(table.read()) == OLD_ROWS
    assert not list(tmp_path.glob("*/_staging/months/*/*.json"))


@pytest.mark.parametrize(
    ("partitions", "step"),
    [(None, "lake/months"), *((REPLACED_PARTITIONS, step) for step in SWAP_STEPS)],
)
def test_failed_move_is_rolled_back_for_all_readers(table, months, partitions, step):
    with stopped_before_moving_to(step, for_good=False):
        if partitions:
            table.overwrite_partitions(months(NEW_ROWS), partitions)
        else:
            table.overwrite(months(NEW_ROWS))
    assert not table.has_unfinished_write()
    assert collect_sorted_rows(table.read()) == OLD_ROWS
    assert (
        collect_sorted_rows(table.spark.read.parquet(table.path), "month", "name")
        == OLD_ROWS
    )


def test_table_stays_readable_when_write_is_interrupted_between_moves(table, months):
    with stopped_before_moving_to("lake/months"):
        table.overwrite(months(NEW_ROWS), batch_id=5)
    assert collect_sorted_rows(table.read()) == NEW_ROWS
    assert table.includes_batch(5) and not table.includes_batch(6)


def test_overwrites_only_specified_partitions(table, months, tmp_path):
    untouched_files = {path for path in table.read().inputFiles() if "month=1" in path}
    table.overwrite_partitions(months(NEW_ROWS), REPLACED_PARTITIONS)
    assert collect_sorted_rows(table.read()) == OLD_ROWS[:2] + NEW_ROWS
    assert untouched_files < set(table.read().inputFiles())
    assert not list(tmp_path.glob("*/months/month=3"))


@pytest.mark.parametrize("step", SWAP_STEPS)
def test_interrupted_partition_swap_is_rolled_forward(table, months, step):
    with stopped_before_moving_to(step):
        table.overwrite_partitions(months(NEW_ROWS), REPLACED_PARTITIONS, batch_id=1)
    assert collect_sorted_rows(table.read()) == OLD_ROWS[:2] + NEW_ROWS
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.spark.read.parquet(table.path)
    assert table.includes_batch(1)
    assert (
        collect_sorted_rows(table.spark.read.parquet(table.path), "month", "name")
        == OLD_ROWS[:2] + NEW_ROWS
    )


def test_retention_removes_only_versions_written_by_same_run(
    spark, table, months, tmp_path
):
    hourly_table = Table(spark, table.path, ["month"], retention=RetentionPolicy(1))
    for hour in range(5):
        hourly_table.overwrite_partitions(months([(3, f"hour {hour}")]), ["month=3"])
    history = spark.read.parquet(
        *map(str, tmp_path.glob("*/_history/months/*/month=3/*.parquet"))
    )
    assert collect_sorted_rows(history, "name") == [("hour 3",), ("march",)]
    assert collect_sorted_rows(hourly_table.read()) == [*OLD_ROWS[:3], (3, "hour 4")]


def test_releasing_scratch_deletes_only_files_materialised_in_scope(spark, months):
    outer_df = materialise(months(OLD_ROWS))
    with releasing_scratch(spark):
        (inner_df,) = run_concurrently(spark, materialise, [months(NEW_ROWS)])
        files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert collect_sorted_rows(outer_df) == OLD_ROWS


def test_batch_log_append_is_idempotent(spark, tmp_path, months):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.read_before(0) is None
    with stopped_before_moving_to("batch_id=0"):
        log.append(0, months(NEW_ROWS))
    log.append(0, months(OLD_ROWS))
    assert collect_sorted_rows(log.append(0, months(NEW_ROWS))) == OLD_ROWS
    log.append(10, months(NEW_ROWS))
    assert log.batch_ids() == [0, 10]
    assert collect_sorted_rows(log.read_before(10), "month", "name") == OLD_ROWS


def test_workspace_is_created_under_checkpoint_dir(spark):
    assert create_workspace(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
