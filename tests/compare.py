"""Helpers for comparing Spark results with the reference SQL definitions run in DuckDB."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import prepend_definitions

TABLES = ("raw_sales", "raw_stores", "raw_products", "csv_files", "json_files")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[dict]:
    """Run a statement that may reference the SQL definitions and return its rows."""
    return run_sql(data_dir, prepend_definitions(statement)).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, in any row order and within a float tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(field: pa.Field) -> str:
        return "instant" if getattr(field.type, "tz", None) else str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_utc(value):
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    # Sort by floating-point columns last, so rounding errors cannot reorder rows that have a key.
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(
        *([to_utc(value) for value in column.to_pylist()] for column in table.columns)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_columns]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
