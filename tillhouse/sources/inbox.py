"""Inbox for incremental deliveries, with ``stores``, ``products`` and ``sales`` directories."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS
from tillhouse.operators.joins import force_shuffle_join
from tillhouse.runtime import create_local_dataframe, materialise
from tillhouse.sources.folders import get_modification_time
from tillhouse.sources.storage import Storage

# Files up to this size are held in memory while split into lines. Larger ones are read in parts.
LARGEST_FILE_BYTES = 1 << 30

_PART_LINES = 2000
_URI_SCHEME_PATTERN = r"\A[^/]*:(//[^/]*)?"
_FILE_EXTENSIONS = {"csv": "csv", "json": "json|jsonl|ndjson"}


@dataclass(frozen=True)
class Inbox:
    """Reads pending files of any size as text, so that each can be parsed with its own header.

    Extensions are case-insensitive and may be followed by ``.gz`` or ``.bz2``. ``received_at`` is
    the modification time. As usual in Spark, names starting with a dot or an underscore are hidden.
    """

    spark: SparkSession
    path: str

    def csv_files(self) -> DataFrame:
        """Return one row per CSV file, or part of a large one, with its ``dataset`` and text."""
        return self._files("csv")

    def json_files(self) -> DataFrame:
        """Like :meth:`csv_files`, for JSON Lines files."""
        return self._files("json")

    def passed_over(self) -> DataFrame:
        """Return the ``file_path`` of each skipped file and the ``reason`` it was skipped."""
        files_df = self._reader().format("binaryFile").load(self.path)
        # Spark lists empty files, but returns no rows for them.
        paths_df = create_local_dataframe(
            self.spark, zip(files_df.inputFiles()), "file_path string"
        )
        sizes_df = files_df.select(
            _strip_uri_scheme("_metadata.file_path").alias("name"), "length"
        )
        path, size = F.col("file_path"), F.col("length")
        reason = (
            F.when(F.isnull(self._dataset(path)), "not in a dataset's folder")
            .when(
                ~_has_extension(path, *_FILE_EXTENSIONS.values()),
                "neither CSV nor JSON",
            )
            .when(F.zeroifnull(size) == 0, "empty")
        )
        return (
            paths_df.join(sizes_df, _strip_uri_scheme(path) == F.col("name"), "left")
            .select(path, reason.alias("reason"))
            .dropna()
        )

    def _files(self, kind: str) -> DataFrame:
        is_large = F.col("_metadata.file_size") > LARGEST_FILE_BYTES
        small_df = self._of_kind(
            self._reader().text(self.path, wholetext=True).filter(~is_large), kind
        )
        split_offset = F.col("_metadata.file_block_start").alias("split")
        large_df = self._reader().text(self.path, lineSep="\n").filter(is_large)
        lines_df = self._of_kind(large_df, kind, split_offset).withColumnRenamed(
            "file_text", "line"
        )
        if lines_df.isEmpty():
            return small_df
        parts_df = _group_lines_into_parts(lines_df, has_header=kind == "csv")
        return small_df.withColumn("lines_before", F.lit(0)).unionByName(parts_df)

    def _of_kind(
        self, text_df: DataFrame, kind: str, *extra_columns: Column
    ) -> DataFrame:
        path = F.col("_metadata.file_path")
        is_match = _has_extension(path, _FILE_EXTENSIONS[kind]) & F.isnotnull(
            self._dataset(path)
        )
        return text_df.filter(is_match).select(
            F.xxhash64(path, get_modification_time()).alias("file_id"),
            path.alias("file_path"),
            get_modification_time().alias("received_at"),
            F.col("value").alias("file_text"),
            self._dataset(path).alias("dataset"),
            *extra_columns,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _dataset(self, file_path: Column) -> Column:
        """Return the name of the dataset whose directory contains a file at any depth, or null."""
        inbox_uri = Storage(self.spark, self.path).qualified(self.path)
        # Computed in Python: constant folding of a shared regexp_replace is not thread-safe.
        depth = re.sub(_URI_SCHEME_PATTERN, "", inbox_uri).count("/")
        directory = F.split_part(
            _strip_uri_scheme(file_path), F.lit("/"), F.lit(depth + 2)
        )
        return F.when(directory.isin([dataset.name for dataset in DATASETS]), directory)


def _group_lines_into_parts(lines_df: DataFrame, has_header: bool) -> DataFrame:
    """Concatenate the lines of each file split into parts, each with a ``lines_before`` offset.

    Every part after a file's first is prefixed with the header, or an empty line if there is none.
    """
    line = F.col("line")
    part_keys = ["file_id", "split", "part"]
    # These ids increase within a split. Materialise them so they are stable across task retries.
    indexed_df = materialise(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "part", F.call_function("div", F.col("place"), F.lit(_PART_LINES))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    parts_df = indexed_df.groupBy(
        *part_keys, "file_path", "received_at", "dataset"
    ).agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("file_text"))

    is_header_candidate = F.lit(has_header) & ~line.isin("", "\r")
    part_stats_df = indexed_df.groupBy(*part_keys).agg(
        F.count("*").alias("lines"),
        F.min_by(line, F.when(is_header_candidate, F.col("place"))).alias("opening"),
    )
    file_window = Window.partitionBy("file_id").orderBy("split", "part")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    part_metadata_df = part_stats_df.select(
        *part_keys,
        F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)).alias(
            "lines_before"
        ),
        F.first("opening", ignorenulls=True).over(preceding_window).alias("header"),
    )
    prefix = F.when(F.col("lines_before") > 0, F.coalesce("header", F.lit("")))
    return (
        parts_df.join(force_shuffle_join(part_metadata_df), part_keys)
        .withColumn("file_text", F.concat_ws("\n", prefix, "file_text"))
        .drop("split", "part", "header")
    )


def _has_extension(path: Column, *extensions: str) -> Column:
    return path.rlike(rf"(?i)\.({'|'.join(extensions)})(\.gz|\.bz2)?\z")


def _strip_uri_scheme(path: Column | str) -> Column:
    return F.regexp_replace(path, _URI_SCHEME_PATTERN, "")
