"""Full refresh of the pipeline, from landing files to reconciled gold marts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import SALES
from tillhouse.functions.money import MONEY_TOTAL
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import load_landing
from tillhouse.plans.gold import rebuild_marts
from tillhouse.plans.layers import MARTS, Lakehouse
from tillhouse.plans.silver import build_silver
from tillhouse.sources.folders import LandingZone
from tillhouse.sources.storage import Storage
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


class RevenueMismatchError(RuntimeError):
    """Raised when a mart's total revenue does not match the silver sales total."""


def refresh(
    landing: LandingZone,
    lake: Lakehouse,
    stages: Collection[str] = STAGES,
    loaded_at: datetime | None = None,
    run_id: str | None = None,
) -> None:
    """Run the selected stages in order, raising on the first failure.

    Each stage reads only the previous stage's output and overwrites its own tables, so it is safe
    to rerun. With a ``run_id``, completed stages are recorded, and a restart with the same ID
    resumes where the run stopped.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {sorted(unknown)}")

    def build_reconciled_gold() -> None:
        rebuild_marts(lake)
        check_revenue(lake)

    steps = {
        "bronze": (lake.bronze_dir, lambda: load_landing(landing, lake)),
        "silver": (lake.silver_dir, lambda: build_silver(lake, loaded_at)),
        "gold": (lake.gold_dir, build_reconciled_gold),
    }
    for stage in sorted(set(stages), key=STAGES.index):
        layer_dir, run_stage = steps[stage]
        storage = Storage(lake.spark, layer_dir)
        marker_path = f"{layer_dir}/_finished_runs/{run_id}"
        if run_id and storage.exists(marker_path):
            log.info("run %s has already finished its %s stage", run_id, stage)
            continue
        run_stage()
        if run_id:
            storage.write_text(marker_path)


def check_revenue(lake: Lakehouse) -> None:
    """Raise :class:`RevenueMismatchError` unless every mart matches silver revenue to the cent."""
    sales = _summarise_table("silver", SALES.name, lake.silver(SALES))
    marts = [_summarise_table("gold", mart, lake.gold(mart)) for mart in MARTS]
    summaries = union_all([sales, *marts]).collect()
    for summary in summaries:
        log.info("%s %s: %s rows, revenue %s", *summary)
    totals = {row.table_name: row.total_revenue for row in summaries}
    if len(set(totals.values())) > 1:
        raise RevenueMismatchError(f"revenue differs between tables: {totals}")


def summarise_layers(lake: Lakehouse) -> DataFrame:
    """Return row counts for all ten tables, plus total revenue for silver sales and the marts."""
    return union_all(_summarise_table(*entry) for entry in lake.tables())


def _summarise_table(layer: str, name: str, table: Table) -> DataFrame:
    df = table.read()
    revenue_col = {"silver": "revenue_eur", "gold": "total_revenue"}.get(layer)
    revenue = F.sum(revenue_col) if revenue_col in df.columns else F.lit(None)
    return df.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        revenue.cast(MONEY_TOTAL).alias("total_revenue"),
    )
