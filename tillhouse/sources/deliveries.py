"""Parsers for delivered files stored in a table, one file per row.

Each file is parsed using its own header, which Spark's file readers cannot do, and malformed lines
are flagged instead of failing the read. Only native Spark expressions are used. Files are read
once, split into chunks of lines and repartitioned, so a large file is parsed in parallel.

A file too large for one row may be split into parts, each with a ``lines_before`` offset. Every
part after the first starts with one extra line, which either repeats the header or is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.text import empty_to_null, lower_ascii, is_full_match
from tillhouse.runtime import repartition_for_parallelism

# Columns retained on each scanned line for merging, and for tracing rejected lines to their source.
PROVENANCE_COLUMNS = ("received_at", "file_path", "line")

_CHUNK_LINES = 2048

# Optional byte-order mark, leading empty lines (group 1), then the first non-empty line (group 2).
_HEADER_PATTERN = r"\A\x{FEFF}?+((?:\r?+\n)*+)([^\n]*?)(?:\r?\n|\z)"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def filter_first_file_parts(files: DataFrame) -> DataFrame:
    """Keep unsplit files and the first part of each multipart file."""
    return (
        files.filter(F.col("lines_before") == 0)
        if "lines_before" in files.columns
        else files
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add the fields of each CSV file's first non-empty line as ``header``, and its line number."""
    empty_lines, first_line = (
        F.regexp_extract("file_text", _HEADER_PATTERN, n) for n in (1, 2)
    )
    header_no = _get_absolute_line_number(
        files, F.regexp_count(empty_lines, F.lit(r"\n")) + 1
    )
    header = _split_fields(empty_to_null(first_line))
    return files.withColumns({"header": header, "header_no": header_no})


def parse_csv_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into ``line_no``, ``fields`` and ``malformed``.

    The input must come from :func:`with_header`. A line is malformed if its quoting is invalid or
    its field count differs from the header's. Each file also gets one placeholder row, in which
    ``is_data`` is false and ``fields`` and ``malformed`` are null.
    """
    lines = _explode_numbered_lines(files.withColumn("width", F.size("header")))
    field_count = F.array_size("fields")
    return (
        lines.withColumn(
            "is_data", (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
        )
        .filter(F.col("is_data") | (F.col("line_no") == 1))
        .withColumn("fields", F.when(F.col("is_data"), _split_fields(F.col("line"))))
        .withColumn("malformed", (field_count == 0) | (field_count != F.col("width")))
    )


def scan_csv(
    files: DataFrame, dataset: Dataset, with_extras: bool = False
) -> DataFrame:
    """Parse the data lines of a dataset's CSV files into its columns, as strings.

    Each column maps to the first matching header name, ignoring ASCII case. ``with_extras`` adds
    an ``extras`` map of the non-empty fields in all other columns, keyed by lowercased header name.
    """

    def get_header_index(name: str | Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    header_df = with_header(files.filter(F.col("dataset") == dataset.name))
    extra_names = F.array_except("names", F.lit(["", *dataset.silver_columns]))
    indexed_df = header_df.withColumn(
        "names", F.transform("header", lower_ascii)
    ).withColumns(
        {
            "positions": F.array(*map(get_header_index, dataset.columns)),
            "extra_positions": F.map_from_arrays(
                extra_names, F.transform(extra_names, get_header_index)
            ),
        }
    )
    value_columns = [
        empty_to_null(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(dataset.columns)
    ]
    if with_extras:
        extras = F.transform_values(
            "extra_positions", lambda _, index: F.get("fields", index)
        )
        value_columns.append(
            F.map_filter(extras, lambda _, value: value != "").alias("extras")
        )
    return _select_scan_columns(
        parse_csv_lines(indexed_df).filter("is_data"), value_columns
    )


def scan_json(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's JSON Lines files into its columns, as strings."""
    # from_json parses numbers as doubles, so quote them to preserve every digit (e.g. 1.50). This
    # also quotes numbers in nested objects, so those objects are read from the original line.
    line = F.col("line")
    name_pattern = "|".join(dataset.columns)
    quoted = F.regexp_replace(
        line, rf'("(?:{name_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )
    may_be_nested = F.locate("{", line, 2) > 0
    records = {
        "exact": _parse_json_record(quoted, dataset),
        "untouched": F.when(may_be_nested, _parse_json_record(line, dataset)),
    }

    def extract_field(name: str) -> Column:
        original = F.col("untouched")[name]
        value = F.when(original.contains("{"), original).otherwise(F.col("exact")[name])
        return empty_to_null(value).alias(name)

    lines = _explode_numbered_lines(files.filter(F.col("dataset") == dataset.name))
    lines = lines.filter(line.rlike(r"\S")).withColumns(records)
    flagged_df = lines.withColumn("malformed", F.isnull("exact"))
    return _select_scan_columns(flagged_df, list(map(extract_field, dataset.columns)))


def _parse_json_record(line: Column, dataset: Dataset) -> Column:
    """Parse a line into a struct of strings, or null if it is not exactly one JSON object.

    from_json ignores trailing content after the first value. To detect it, the line is wrapped in
    an array between two sentinels, derived from its hash so that it cannot forge them. The line is
    valid only if the array parses to exactly three items with both sentinels intact.
    """
    sentinel = F.xxhash64("line").cast("string")
    template = '{"items":[{"%3$s":%1$s},%2$s,{"%3$s":%1$s}]}'
    fields_ddl = ", ".join(f"{name}: string" for name in dataset.columns)
    wrapped = F.format_string(template, sentinel, line, F.lit(dataset.key))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_record(result: Column) -> Column:
        items = result["items"]
        first_matches, last_matches = (
            F.get(items, i)[dataset.key] == sentinel for i in (0, 2)
        )
        is_valid = (
            F.isnull(result["error"])
            & (F.size(items) == 3)
            & first_matches
            & last_matches
        )
        return F.when(is_valid, F.get(items, 1))

    # Bind the parsed line to a lambda variable so it is evaluated once, not once per reference.
    return F.transform(F.array(parsed), unwrap_record)[0]


def _split_lines(text: Column) -> Column:
    """Strip any leading byte-order mark and split the text on LF or CRLF."""
    without_bom = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return an empty array if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            is_full_match(line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
            F.transform(raw_fields, unquote),
        )
        .otherwise(F.array().cast("array<string>"))
    )


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(_CHUNK_LINES))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, _CHUNK_LINES)
    )
    # Every file has at least one chunk. The outer explode only stops Spark from inferring a
    # non-empty filter, which would split the file again.
    chunks_df = (
        files.withColumn("lines", _split_lines(F.col("file_text")))
        .select("*", F.posexplode_outer(chunks).alias("chunk_no", "chunk"))
        .drop("file_text", "lines")
    )
    keys = [
        name
        for name in ("file_id", "lines_before", "chunk_no")
        if name in chunks_df.columns
    ]
    line_no = _get_absolute_line_number(
        files, F.col("chunk_no") * _CHUNK_LINES + F.col("line_no") + 1
    )
    return (
        repartition_for_parallelism(chunks_df, *keys)
        .select("*", F.posexplode_outer("chunk").alias("line_no", "line"))
        .withColumn("line_no", line_no)
        .drop("chunk_no", "chunk")
    )


def _get_absolute_line_number(files: DataFrame, line_no: Column) -> Column:
    """Convert a line number within a file part to its line number in the full file."""
    if "lines_before" not in files.columns:
        return line_no
    return (line_no + F.greatest(F.col("lines_before") - 1, F.lit(0))).cast("int")


def _select_scan_columns(lines: DataFrame, value_columns: list[Column]) -> DataFrame:
    return lines.select(
        "file_id", "line_no", *value_columns, "malformed", *PROVENANCE_COLUMNS
    )
