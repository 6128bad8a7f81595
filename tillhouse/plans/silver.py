"""Bronze to silver: clean the three datasets and reconcile their row counts."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.operators.cleaning import (
    cast_columns,
    clean,
    has_key,
    meets_rule,
    with_load_time,
)
from tillhouse.plans.bronze import read_active_rows
from tillhouse.plans.layers import Lakehouse
from tillhouse.runtime import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

_RECONCILIATION_SCHEMA = (
    "dataset string, rows_in long, null_key long, failed_rule long, duplicates long,"
    " rows_out long, warning boolean"
)


def build_silver(lake: Lakehouse, loaded_at: datetime | None = None) -> DataFrame:
    """Overwrite the three silver tables and return :func:`reconcile_row_counts` for each.

    Later deliveries in bronze are included, and rolled-back loads are excluded.
    All rows get the same ``ingested_at``: ``loaded_at``, which defaults to the run's start time.
    """
    loaded_at = loaded_at or datetime.now(UTC)

    def build_table(dataset: Dataset) -> Row:
        bronze = read_active_rows(lake, dataset)
        silver = lake.silver(dataset)
        silver.overwrite(with_load_time(clean(bronze, dataset), loaded_at))
        reconciliation = reconcile_row_counts(bronze, silver.read(), dataset).first()
        if reconciliation.warning:
            log.warning("cleaning removed rows: %s", reconciliation.asDict())
        return reconciliation

    return create_local_dataframe(
        lake.spark,
        run_concurrently(lake.spark, build_table, DATASETS),
        _RECONCILIATION_SCHEMA,
    )


def reconcile_row_counts(
    bronze: DataFrame, silver: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return one row of input, output and dropped row counts.

    Each dropped row is counted under the first reason that applies. This takes a separate pass
    over two bronze columns, because metrics observed during the write would double-count whenever
    Spark recomputes part of the shuffle after losing an executor.
    """
    counts = cast_columns(bronze, dataset).agg(
        F.count("*").alias("rows_in"),
        F.count_if(~has_key(dataset)).alias("null_key"),
        F.count_if(has_key(dataset) & ~meets_rule(dataset)).alias("failed_rule"),
    )
    dropped_count = F.col("rows_in") - F.col("rows_out")
    return counts.withColumn("rows_out", silver.agg(F.count("*")).scalar()).select(
        F.lit(dataset.name).alias("dataset"),
        "rows_in",
        "null_key",
        "failed_rule",
        (dropped_count - F.col("null_key") - F.col("failed_rule")).alias("duplicates"),
        "rows_out",
        (dropped_count != 0).alias("warning"),
    )
