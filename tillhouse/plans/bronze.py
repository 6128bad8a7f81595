"""Landing zone to bronze: ingest raw rows into columnar storage without cleaning them."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, SALES, Dataset
from tillhouse.functions.dates import received_between
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import Lakehouse
from tillhouse.runtime import run_concurrently
from tillhouse.sources.folders import (
    CORRUPT_FILE_COLUMN,
    CORRUPT_RECORD_COLUMN,
    LandingZone,
)

log = logging.getLogger(__name__)


def ingest_bronze(landing: LandingZone, lake: Lakehouse) -> DataFrame:
    """Overwrite the three bronze tables and return the columns and row count of each."""
    load_landing(landing, lake)
    return union_all(
        _profile_columns(lake.bronze(dataset).read(), dataset) for dataset in DATASETS
    )


def load_landing(landing: LandingZone, lake: Lakehouse) -> None:
    """Overwrite the three bronze tables with the files in the landing zone.

    Corrupt records, whose fields don't match the schema, would put values in the wrong columns.
    They are written to :meth:`Lakehouse.damaged` with their file name instead, and their count
    is logged.
    """

    def load_dataset(dataset: Dataset) -> None:
        raw_df = landing.read(lake.spark, dataset)
        is_corrupt = F.isnotnull(CORRUPT_RECORD_COLUMN)
        observation = Observation()
        corrupt_table = lake.damaged(dataset)
        parsed_df = raw_df.observe(
            observation, F.count_if(is_corrupt).alias("damaged")
        ).filter(~is_corrupt)
        lake.bronze(dataset).overwrite(
            parsed_df.drop(CORRUPT_RECORD_COLUMN, CORRUPT_FILE_COLUMN)
        )
        if count := observation.get["damaged"]:
            log.warning(
                "%s damaged lines of %s are kept in %s",
                count,
                dataset.name,
                corrupt_table.path,
            )
        if count or corrupt_table.exists():
            corrupt_table.recreate(raw_df.filter(is_corrupt & F.lit(count > 0)))

    run_concurrently(lake.spark, load_dataset, DATASETS)


def read_active_rows(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Read the input to silver: the full load and later well-formed rows, minus rollbacks."""
    dfs = [lake.bronze(dataset).read()]
    if (deliveries := lake.deliveries(dataset)).exists():
        dfs.append(deliveries.read().filter(~F.col("malformed")))
    raw_cols = [
        F.col(field.name).try_cast(field.dataType) for field in dataset.raw_schema
    ]
    return union_all(df.select(*raw_cols) for df in dfs).filter(
        ~is_withdrawn(lake, dataset)
    )


def is_withdrawn(lake: Lakehouse, dataset: Dataset) -> Column:
    """Return a predicate for rows received in a rolled-back time window. Never null."""
    if dataset is not SALES or not lake.withdrawals().exists():
        return F.lit(False)
    windows = (
        lake.withdrawals().read().selectExpr("string(start)", "string(end)").collect()
    )
    in_any_window = reduce(or_, (received_between(*window) for window in windows))
    return F.isnotnull("received_at") & in_any_window


def _profile_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    names, dtypes = map(list, zip(*df.dtypes, strict=True))
    non_null_counts = F.array(*(F.count(f"`{name}`") for name in names))
    counts_df = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("counts"))
    index = F.col("index")
    return counts_df.select(
        "row_count", F.posexplode("counts").alias("index", "filled")
    ).select(
        F.lit(dataset.name).alias("dataset"),
        F.lit(names)[index].alias("column_name"),
        (index + 1).alias("column_position"),
        F.lit(dtypes)[index].alias("bronze_type"),
        "row_count",
        "filled",
    )
