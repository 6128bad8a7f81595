"""Pre-load quality checks on delivered CSV files."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, TEXT
from tillhouse.functions.parsing import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    is_unparseable,
    parse_date,
)
from tillhouse.functions.text import empty_to_null, lower_ascii, is_full_match
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint
from tillhouse.sources.deliveries import parse_csv_lines, with_header

_TARGETS_TYPE = "map<string, array<struct<name: string, kind: string>>>"
_OBSERVATION_KINDS = ("delivered", "expected", "mistyped")

# Bit flag for each candidate type in type inference, ordered narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}


def profile_files(files: DataFrame) -> DataFrame:
    """Return each file's columns, row count, malformed row count and the file it duplicates.

    Duplicates are detected by a SHA-256 content hash, which avoids pairwise file comparisons.
    """
    header = F.col("header")
    file_metadata = {
        "column_names": F.when(F.size(header) > 0, F.array_join(header, "|")),
        "column_count": F.size(header),
        "content": F.concat(F.sha2("file_text", 256), "dataset"),
    }
    profiles = checkpoint(
        parse_csv_lines(with_header(files).withColumns(file_metadata))
        .groupBy("file_id", "dataset", "received_at", *file_metadata)
        .agg(
            F.count_if("is_data").alias("row_count"),
            F.count_if("malformed").alias("malformed"),
        )
    )
    originals = profiles.groupBy("content").agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("original")
    )
    is_duplicate = (F.col("original") != F.col("file_id")) & (F.col("row_count") > 0)
    return lookup(profiles, originals, "content").select(
        "file_id",
        "dataset",
        "column_names",
        "column_count",
        "row_count",
        F.col("malformed").alias("malformed_rows"),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values in each column of each file."""
    # Drop malformed lines by exploding null. A filter would be pushed down and re-split every line.
    empty_array = F.array().cast("array<string>")
    values = F.when(~F.col("is_data"), empty_array).when(
        ~F.col("malformed"), F.col("fields")
    )
    cells = F.posexplode(F.arrays_zip("header", "values")).alias("index", "cell")
    value = empty_to_null(F.col("cell.values"))
    type_mask = F.when(F.isnotnull(value), _compatible_type_mask(value))
    column_stats = (
        parse_csv_lines(with_header(files))
        .withColumn("values", values)
        .select("file_id", cells)
        .groupBy("file_id", "index", F.col("cell.header").alias("column_name"))
        .agg(F.bit_and(type_mask).alias("fits"), F.count(value).alias("filled"))
    )
    narrowest_type = F.coalesce(
        *(
            F.when(F.col("fits").bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        F.lit("string"),
    )
    position = (F.col("index") + 1).alias("column_position")
    return column_stats.select(
        "file_id",
        position,
        "column_name",
        narrowest_type.alias("inferred_type"),
        "filled",
    )


def check_schema(files: DataFrame) -> DataFrame:
    """Report schema mismatches per file: missing, unexpected, repeated or mistyped columns."""
    known_files = files.filter(
        F.col("dataset").isin([dataset.name for dataset in DATASETS])
    )
    header_df = with_header(known_files).withColumn(
        "header", F.transform("header", lower_ascii)
    )
    counts = (
        _extract_column_observations(header_df)
        .groupBy("file_id", "dataset", "column_name")
        .agg(
            *(
                F.count_if(F.col("mention") == kind).alias(kind)
                for kind in _OBSERVATION_KINDS
            )
        )
    )
    differences = F.array(
        F.when(F.col("delivered") == 0, "missing"),
        F.when(F.col("expected") == 0, "unexpected"),
        F.when(F.col("delivered") > 1, "repeated"),
        F.when(F.col("mistyped") > 0, "type"),
    )
    return (
        counts.withColumn("difference", F.explode(F.array_compact(differences)))
        .withColumn(
            "bad_values", F.when(F.col("difference") == "type", F.col("mistyped"))
        )
        .drop(*_OBSERVATION_KINDS)
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that a value can be parsed as."""
    bits = _TYPE_BITS
    integer_mask = (
        F.when(
            value.try_cast("int").isNotNull(),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(value.try_cast("long").isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        F.when(is_full_match(value, INTEGER_PATTERN), integer_mask)
        .when(is_full_match(value, NUMBER_PATTERN), bits["double"])
        .when(parse_date(value).isNotNull(), bits["date"])
        .when(lower_ascii(value).isin("true", "false"), bits["boolean"])
        .otherwise(0)
    )


def _extract_column_observations(header_df: DataFrame) -> DataFrame:
    """Return one row per header name, expected column and value that fails to parse as its type."""
    schemas = {
        dataset.name: [
            {"name": name, "kind": dtype.simpleString()}
            for name, dtype in dataset.types.items()
        ]
        for dataset in DATASETS
    }
    target_schema = F.from_json(F.lit(json.dumps(schemas)), _TARGETS_TYPE)[
        F.col("dataset")
    ]

    def build_spec(name: Column, kind: Column | str) -> Column:
        index = F.array_position("header", name).cast("int") - 1
        return F.struct(
            name.alias("column_name"), F.lit(kind).alias("kind"), index.alias("index")
        )

    typed_fields = F.filter(
        target_schema, lambda field: field["kind"] != TEXT.simpleString()
    )
    file_specs = {
        "typed": F.transform(
            typed_fields, lambda field: build_spec(field["name"], field["kind"])
        ),
        "named": F.concat(
            F.transform("header", lambda name: build_spec(name, "delivered")),
            F.transform(
                target_schema, lambda field: build_spec(field["name"], "expected")
            ),
        ),
    }
    row_specs = F.when(~F.col("is_data"), F.col("named")).when(
        ~F.col("malformed"), F.col("typed")
    )
    value = F.get("fields", F.col("index"))
    kind = F.col("kind")
    types = dict.fromkeys(
        dtype for dataset in DATASETS for dtype in dataset.types.values()
    )
    checks = [
        F.when(kind == t.simpleString(), is_unparseable(value, t))
        for t in types
        if t != TEXT
    ]
    return (
        parse_csv_lines(header_df.withColumns(file_specs))
        .select("file_id", "dataset", "is_data", "fields", F.inline(row_specs))
        .filter(F.coalesce(*checks, F.lit(True)))
        .withColumn("mention", F.when(F.col("is_data"), "mistyped").otherwise(kind))
    )
