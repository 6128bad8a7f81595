"""CSV and JSON directory I/O for the landing zone and for exports to other systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.datasets import TEXT, Dataset
from tillhouse.functions.dates import epoch
from tillhouse.sources.tables import Table

CORRUPT_RECORD_COLUMN = "damaged_line"
CORRUPT_FILE_COLUMN = "damaged_file"

_MODIFICATION_TIME_COLUMN = "_file_time"

# RFC 4180. Spark's defaults would escape with backslashes and trim values on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as UTF-8 CSV files with headers, overwriting any previous export.

    As with any stored table, the previous export is kept until the new one is complete, and the
    schema that downstream readers rely on cannot change.
    """
    table = Table(
        df.sparkSession, path, file_format="csv", lineSep="\n", **_CSV_OPTIONS
    )
    table.overwrite(df)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with headers, using an explicit schema, inferred types or string columns.

    A mismatched header or a malformed record fails the read with an error that names the file.
    """
    df = _scan_csv(spark, path, schema, infer_types, "FAILFAST")
    return df.drop(
        CORRUPT_RECORD_COLUMN, CORRUPT_FILE_COLUMN, _MODIFICATION_TIME_COLUMN
    )


@dataclass(frozen=True)
class LandingZone:
    """Reads source system files from the ``stores``, ``products`` and ``sales`` directories.

    Attributes:
        path: The parent of those three directories. It is never written to.
        file_format: ``csv``, or ``json`` for JSON Lines.
        infer_types: Infer column types in an extra pass over the files. By default values stay
            strings, so ``007`` keeps its leading zeros and one bad value cannot change the schema.
        renames: Mapping from source column names to the library's column names.
    """

    path: str
    file_format: str = "csv"
    infer_types: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Return one raw, uncleaned row per record of a dataset.

        A corrupt record has its text in ``damaged_line`` and its file path in ``damaged_file``;
        both are null otherwise. A missing or unparseable ``received_at`` falls back to the file's
        modification time, in UTC.
        """
        df = self._read_files(spark, dataset).withColumnsRenamed(dict(self.renames))
        received_at = F.col(_MODIFICATION_TIME_COLUMN).cast("string")
        if "received_at" in df.columns:
            source_time = F.col("received_at").cast("string")
            received_at = F.nvl2(
                source_time.try_cast("timestamp_ntz"), source_time, received_at
            )
        return df.withColumn("received_at", received_at).drop(_MODIFICATION_TIME_COLUMN)

    def _read_files(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        path = f"{self.path}/{dataset.name}"
        if self.file_format == "csv":
            return _scan_csv(spark, path, None, self.infer_types, "PERMISSIVE")
        if self.file_format == "json":
            source_names = {target: source for source, target in self.renames.items()}
            names = [source_names.get(name, name) for name in dataset.raw_schema.names]
            schema = StructType([StructField(name, TEXT) for name in names])
            if self.infer_types:
                schema = spark.read.json(path, mode="DROPMALFORMED").schema
            return _with_file_metadata(
                _create_permissive_reader(spark, schema).json(path)
            )
        raise ValueError(f"landing files must be csv or json, not {self.file_format}")


def _scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    infer_types: bool,
    mode: str,
) -> DataFrame:
    """Read CSV files in splits, except files with quoted newlines, which are not splittable."""
    multiline_files = _find_multiline_csv_files(spark, path)
    # Spark only detects extra fields when it parses all columns.
    options = {
        **_CSV_OPTIONS,
        "enforceSchema": False,
        "columnPruning": False,
        "mode": mode,
    }
    if schema is None:
        reader = spark.read.options(
            **options, multiLine=bool(multiline_files) and infer_types
        )
        schema = reader.csv(path, inferSchema=infer_types).schema

    def read(multi_line: bool) -> DataFrame:
        df = (
            _create_permissive_reader(spark, schema)
            .options(**options, multiLine=multi_line)
            .csv(path)
        )
        return _with_file_metadata(
            df.filter(F.col("_metadata.file_path").isin(multiline_files) == multi_line)
        )

    return read(False).union(read(True)) if multiline_files else read(False)


def _find_multiline_csv_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files with quotes left open at the end of a line and all closed on later lines.

    An unterminated quote corrupts only its own line, since its file is read line by line.
    """
    line, quote = F.col("value"), F.lit('"')
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, quote))
    has_closing_quote = line.rlike(r'\A[^"]*+(?:""[^"]*+)*+"(?:,|\z)')
    unbalanced_df = (
        spark.read.text(path)
        .filter(line.contains(quote) & (quote_count % 2 == 1))
        .groupBy("_metadata.file_path")
        .agg(
            F.count("*").alias("lines"), F.count_if(has_closing_quote).alias("closing")
        )
    )
    is_multiline = (F.col("lines") % 2 == 0) & (2 * F.col("closing") >= F.col("lines"))
    return [row.file_path for row in unbalanced_df.filter(is_multiline).collect()]


def _create_permissive_reader(
    spark: SparkSession, schema: StructType
) -> DataFrameReader:
    reader = spark.read.schema(
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, TEXT)])
    )
    return reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    path = F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), F.col("_metadata.file_path"))
    return df.withColumns(
        {CORRUPT_FILE_COLUMN: path, _MODIFICATION_TIME_COLUMN: get_modification_time()}
    )


def get_modification_time() -> Column:
    """Return the source file's modification time in UTC, regardless of the session time zone."""
    microseconds = F.unix_micros("_metadata.file_modification_time")
    return epoch() + microseconds * F.expr("INTERVAL 1 MICROSECOND")
