"""Load delivered CSV files into silver, preserving extra columns added upstream (schema drift)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.operators.cleaning import (
    keep_latest,
    with_load_time,
    filter_valid_rows,
    with_calendar,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import Lakehouse
from tillhouse.runtime import run_concurrently, materialise, releasing_scratch
from tillhouse.sources.deliveries import scan_csv
from tillhouse.sources.registration import identifier

MAX_EXTRA_COLUMNS = 2_000

_LINEAGE_COLUMNS = ("file_id", "line_no")
# Column metadata key that marks an extra column and holds its name in the source file.
_DELIVERED_AS = "delivered_as"


def load_with_extras(
    csv_files: DataFrame, lake: Lakehouse, loaded_at: datetime | None = None
) -> None:
    """Overwrite the three bronze and silver tables with the well-formed lines of the given files.

    Bronze stores each line's additional fields in the ``extras`` map. Silver has the cleaned
    columns, the source file and line of the retained record, and a string column for each extra
    field that has a value. Extra fields never affect deduplication and are never filled in from
    a duplicate record.

    Raises:
        ValueError: If a silver table would get more than ``MAX_EXTRA_COLUMNS`` extra columns,
            which suggests files without a header.
    """
    loaded_at = loaded_at or datetime.now(UTC)

    def load_dataset(dataset: Dataset) -> None:
        lines_df = scan_csv(csv_files, dataset, with_extras=True).filter(
            ~F.col("malformed")
        )
        lake.bronze(dataset).overwrite(lines_df.drop("line", "malformed"))
        valid_df = filter_valid_rows(
            lake.bronze(dataset).read().drop("file_path"), dataset
        )
        latest_df = materialise(keep_latest(valid_df, dataset, then=_LINEAGE_COLUMNS))
        base_cols = [*dataset.silver_columns, *_LINEAGE_COLUMNS]
        df = with_load_time(with_calendar(latest_df, dataset), loaded_at)
        lake.silver(dataset).recreate(
            df.select(*base_cols, *_build_extra_columns(latest_df, base_cols))
        )

    with releasing_scratch(lake.spark):
        run_concurrently(lake.spark, load_dataset, DATASETS)


def read_extra_values(lake: Lakehouse) -> DataFrame:
    """Unpivot the extra columns of the stored silver tables into one row per non-null value.

    A record with no extra values yields one row with a null ``column_name`` and ``value``.
    """

    def unpivot_extras(dataset: Dataset) -> DataFrame:
        silver_df = lake.silver(dataset).read()
        pairs = [
            F.struct(F.lit(field.metadata[_DELIVERED_AS]), identifier(field.name)).cast(
                "struct<column_name: string, value: string>"
            )
            for field in silver_df.schema
            if _DELIVERED_AS in field.metadata
        ]
        extras = F.array(*pairs).cast(
            "array<struct<column_name: string, value: string>>"
        )
        return silver_df.select(
            F.lit(dataset.name).alias("dataset"),
            F.col(dataset.key).alias("record_key"),
            F.inline_outer(F.filter(extras, lambda extra: F.isnotnull(extra["value"]))),
            *_LINEAGE_COLUMNS,
        )

    return union_all(map(unpivot_extras, DATASETS))


def _build_extra_columns(df: DataFrame, base_cols: Sequence[str]) -> list[Column]:
    """Build one column per extra field, appending underscores on case-insensitive collisions."""
    names_df = df.select(F.explode(F.map_keys("extras")).alias("name")).distinct()
    names = [
        row.name
        for row in names_df.orderBy("name").limit(MAX_EXTRA_COLUMNS + 1).collect()
    ]
    if len(names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_EXTRA_COLUMNS} different extra columns"
        )
    used_names, columns = set(base_cols), []
    for name in names:
        unique_name = name
        while unique_name.upper().casefold() in used_names:
            unique_name += "_"
        used_names.add(unique_name.upper().casefold())
        columns.append(
            F.col("extras")[name].alias(unique_name, metadata={_DELIVERED_AS: name})
        )
    return columns
