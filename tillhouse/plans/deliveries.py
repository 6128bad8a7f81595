"""Merge pending CSV and JSON files into silver."""

from __future__ import annotations

from datetime import datetime
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.operators.changes import INSERTED, UNCHANGED, UPDATED, WITHDRAWN
from tillhouse.operators.joins import KeyMembershipFilter, union_all
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.upsert import replace_rows, upsert
from tillhouse.quality.rejections import rejection_reason
from tillhouse.runtime import run_concurrently, materialise
from tillhouse.sources.deliveries import scan_csv, scan_json

LINE_KEY = ("source", "file_id", "line_no")


def merge_deliveries(
    lake: Lakehouse,
    dataset: Dataset,
    csv_files: DataFrame | None = None,
    json_files: DataFrame | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert the valid lines of delivered files into silver and return the changes made.

    Malformed and invalid lines go to the dataset's quarantine table, with their file, line number
    and rejection reason. The merge is idempotent: reprocessing a file changes neither table.
    """
    lines_df = validate_deliveries(dataset, csv_files, json_files)
    tasks = (
        lambda: upsert(
            lake.silver(dataset),
            lines_df.filter(F.isnull("reason")),
            dataset,
            loaded_at,
        ),
        lambda: quarantine_lines(lake, dataset, lines_df),
    )
    changes_df, _ = run_concurrently(lake.spark, call, tasks)
    return changes_df


def validate_deliveries(
    dataset: Dataset, csv_files: DataFrame | None, json_files: DataFrame | None
) -> DataFrame:
    """Parse and validate data lines. Rejected ones get a ``reason`` and keep their raw ``line``."""
    sources = {"csv": (scan_csv, csv_files), "json": (scan_json, json_files)}
    source_dfs = [
        scan(files, dataset).withColumn("source", F.lit(source))
        for source, (scan, files) in sources.items()
        if files is not None
    ]
    if not source_dfs:
        raise ValueError("give csv_files, json_files or both")
    reason = F.when(F.col("malformed"), "malformed").otherwise(
        rejection_reason(dataset)
    )
    validated_df = union_all(source_dfs).withColumn("reason", reason)
    return materialise(
        validated_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )


def quarantine_lines(
    lake: Lakehouse, dataset: Dataset, validated_df: DataFrame
) -> None:
    """Upsert the rejected lines into the quarantine table, so that each is stored once."""
    rejected_df = validated_df.filter(F.isnotnull("reason")).select(
        "source",
        "file_id",
        "file_path",
        "line_no",
        "line",
        "reason",
        "received_at",
        F.trunc(F.to_date("received_at"), "month").alias("arrival_month"),
    )
    replace_rows(lake.quarantine(dataset), rejected_df, rejected_df, LINE_KEY)


def with_merge_action(
    merged_df: DataFrame, changes_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Add each row's ``merge_action`` and ``previous`` attributes to a merged table.

    Only rows that may have changed are joined to ``changes_df``, which should be materialised.
    """
    attributes = F.struct(*dataset.attributes)
    is_preimage = F.col("action") == WITHDRAWN
    actions_df = changes_df.filter(F.col("action") != UPDATED).select(
        dataset.key,
        F.when(is_preimage, UPDATED).otherwise(INSERTED).alias("merge_action"),
        F.when(is_preimage, attributes).alias("previous"),
    )
    key_filter = KeyMembershipFilter(actions_df.select(dataset.key))
    joined_df = key_filter.passing(merged_df).join(actions_df, dataset.key, "left")
    return joined_df.unionByName(
        key_filter.others(merged_df), allowMissingColumns=True
    ).withColumns(
        {
            "previous": F.when(F.isnull("merge_action"), attributes).otherwise(
                F.col("previous")
            ),
            "merge_action": F.coalesce("merge_action", F.lit(UNCHANGED)),
        }
    )
