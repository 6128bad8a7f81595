"""Nightly job that loads pending files through bronze, silver and gold of a live lakehouse."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, SALES, Dataset
from tillhouse.operators.joins import union_all
from tillhouse.plans import gold
from tillhouse.plans.bronze import is_withdrawn
from tillhouse.plans.deliveries import LINE_KEY, validate_deliveries, quarantine_lines
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.refresh import check_revenue
from tillhouse.plans.upsert import replace_rows, upsert
from tillhouse.runtime import run_concurrently, releasing_scratch
from tillhouse.sources.deliveries import filter_first_file_parts
from tillhouse.sources.inbox import Inbox

log = logging.getLogger(__name__)


def run_inbox(
    inbox_dir: str, lake: Lakehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Call :func:`run_deliveries` on an inbox's dataset folders, leaving the files unchanged."""
    inbox = Inbox(lake.spark, inbox_dir)
    files = (inbox.csv_files(), inbox.json_files())
    return run_deliveries(lake, *files, loaded_at, inbox.passed_over())


def run_deliveries(
    lake: Lakehouse,
    csv_files: DataFrame,
    json_files: DataFrame,
    loaded_at: datetime | None = None,
    skipped_files: DataFrame | None = None,
) -> DataFrame:
    """Load delivered files and return the ``file_path`` and ``reason`` of any not loaded.

    Every data line is written to bronze once, with its file and line number. Invalid lines are
    also quarantined, and valid ones are upserted into silver. Changes to sales, stores and
    products are then propagated to the marts, whose revenue must reconcile with silver.
    Registered tables are kept in sync. Every step is idempotent, so an interrupted run can be
    completed by rerunning it.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    gold_was_current = gold.is_current(lake)

    def load_dataset(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
        lines = validate_deliveries(dataset, csv_files, json_files)
        delivered = lines.drop("reason").withColumn(
            "arrival_date", F.to_date("received_at")
        )
        replace_rows(lake.deliveries(dataset), delivered, delivered, LINE_KEY)
        quarantine_lines(lake, dataset, lines)
        valid_lines = lines.filter(F.isnull("reason") & ~is_withdrawn(lake, dataset))
        return lines, upsert(lake.silver(dataset), valid_lines, dataset, loaded_at)

    with releasing_scratch(lake.spark):
        lines, changes = zip(
            *run_concurrently(lake.spark, load_dataset, DATASETS), strict=True
        )
        gold.sync_gold(lake, gold_was_current, changes[DATASETS.index(SALES)])
        unloaded = _find_files_without_valid_lines(
            {"csv": csv_files, "json": json_files}, lines
        )
        lake.unloaded_files().overwrite(
            unloaded.union(skipped_files) if skipped_files else unloaded
        )
    check_revenue(lake)

    report = lake.unloaded_files().read()
    if count := report.count():
        log.warning(
            "%s waiting files were not loaded; see %s",
            count,
            lake.unloaded_files().path,
        )
    return report


def _find_files_without_valid_lines(
    files: dict[str, DataFrame], lines: tuple[DataFrame, ...]
) -> DataFrame:
    pending_files = union_all(
        filter_first_file_parts(df).select(
            F.lit(source).alias("source"), "file_id", "file_path"
        )
        for source, df in files.items()
    )
    parsed_files = (
        union_all(df.select("source", "file_id", "malformed") for df in lines)
        .groupBy("source", "file_id")
        .agg(F.bool_and("malformed").alias("all_malformed"))
    )
    reason = F.when(F.isnull("all_malformed"), "no data line of a known dataset").when(
        F.col("all_malformed"), "only malformed lines"
    )
    file_status = pending_files.join(parsed_files, ["source", "file_id"], "left")
    return file_status.select("file_path", reason.alias("reason")).dropna(
        subset="reason"
    )
