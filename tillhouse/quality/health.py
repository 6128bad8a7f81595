"""Health checks that verify stored tables exist, are readable and contain rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import SALES
from tillhouse.runtime import run_concurrently, create_local_dataframe
from tillhouse.sources.registration import identifier
from tillhouse.sources.tables import Table

_MAX_DETAIL_LENGTH = 80
_CHECK_SCHEMA = (
    "layer string, table_name string, status string, row_count long, latest_load timestamp,"
    " detail string"
)


class _HealthCheckResult(NamedTuple):
    status: str
    row_count: int = 0
    latest_load: datetime | None = None
    detail: str = ""


def check_table_health(
    spark: SparkSession, tables: Iterable[tuple[str, str, Table]]
) -> DataFrame:
    """Inspect each ``(layer, name, table)`` and report it as OK, EMPTY or ERROR.

    Each table is checked in a separate read-only job, so one failure doesn't mask other results.
    Every value is decoded, since a valid Parquet footer doesn't rule out corrupt data pages.
    """

    def check_table(entry: tuple[str, str, Table]) -> tuple:
        layer, name, table = entry
        return (layer, name, *_inspect_table(name, table))

    return create_local_dataframe(
        spark, run_concurrently(spark, check_table, tables), _CHECK_SCHEMA
    )


def summarise_health(checks: DataFrame) -> DataFrame:
    """Aggregate check results per layer and overall (``all``). Empty tables count as healthy."""
    status = F.col("status")
    counts = checks.rollup("layer").agg(
        F.count("*").alias("checks"),
        F.count_if(status == "OK").alias("ok_tables"),
        F.count_if(status == "EMPTY").alias("empty_tables"),
        F.count_if(status == "ERROR").alias("error_tables"),
        F.sum("row_count").alias("total_rows"),
    )
    return counts.fillna({"layer": "all"}).withColumn(
        "healthy", F.col("error_tables") == 0
    )


def _inspect_table(name: str, table: Table) -> _HealthCheckResult:
    try:
        if not table.exists():
            return _HealthCheckResult(
                "ERROR", detail="the table's folder is missing or holds no files"
            )
        if table.has_unfinished_write():
            return _HealthCheckResult(
                "ERROR", detail="a write is unfinished; run its job again"
            )
        df = table.read()
        has_sales_load_time = name == SALES.name and "ingested_at" in df.columns
        latest_load_expr = F.max("ingested_at") if has_sales_load_time else F.lit(None)
        column_counts = (F.count(identifier(column)) for column in df.columns)
        row_count, latest_load, *_ = df.agg(
            F.count("*"), latest_load_expr, *column_counts
        ).first()
    except (PySparkException, Py4JJavaError, ValueError) as error:
        return _HealthCheckResult("ERROR", detail=_format_error(error))
    if row_count == 0:
        return _HealthCheckResult("EMPTY", detail="the table has no rows")
    return _HealthCheckResult(
        "OK", row_count, latest_load and latest_load.astimezone(UTC)
    )


def _format_error(error: Exception) -> str:
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return f"unreadable: {message}".splitlines()[0][:_MAX_DETAIL_LENGTH]
