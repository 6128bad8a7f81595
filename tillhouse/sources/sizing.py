"""Partition sizing, so that a growing table gets more tasks instead of larger ones.

Spark sizes tasks by compressed bytes. A sales row takes about ten bytes on disk and about fifteen
times that in a sort, so Spark's default 128 MB split can need gigabytes of memory in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.storage import Storage

TASK_BYTES_KEY = "spark.tillhouse.taskBytes"

_DEFAULT_TASK_BYTES = "16m"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of shuffle size to columnar file size.
_SHUFFLE_EXPANSION_FACTOR = 4
# Converts a task's byte budget to a row limit, about twice the row count of a typical split.
_BYTES_PER_ROW = 4
# Adjacent rows are repartitioned in blocks, which keeps them compressible.
_ROWS_PER_BLOCK = 256


def configure_partition_sizes(spark: SparkSession, path: str) -> None:
    """Cap the scan and shuffle partition sizes for the table at a path.

    This lowers the session's split and shuffle partition sizes to ``spark.tillhouse.taskBytes``
    and raises the initial shuffle partition count to suit the table; AQE coalesces the partitions
    of small shuffles. The settings are not restored, because evaluation is lazy. Finer-grained
    settings are preserved, and nothing changes if the table fits in one task.
    """
    task_bytes = _get_task_bytes(spark)
    _, table_bytes = Storage(spark, path).usage(path)
    if table_bytes <= task_bytes:
        return
    for key in _PARTITION_SIZE_KEYS:
        if _parse_byte_size(spark, spark.conf.get(key)) > task_bytes:
            spark.conf.set(key, task_bytes)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = (
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or shuffle_partitions
    )
    required_partitions = max(
        _SHUFFLE_EXPANSION_FACTOR * table_bytes // task_bytes, int(shuffle_partitions)
    )
    if required_partitions > int(initial_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


def repartition_oversized_scan(scan_df: DataFrame, path: str) -> DataFrame:
    """Repartition a direct Parquet scan if any task would get too many rows.

    Row groups are not splittable, and a 128 MB one holds over ten million sales. A count, which
    reads no columns, detects oversized partitions, and only then is the data shuffled. Partitioning
    by row position in the file needs no sort and avoids skew regardless of the values.
    """
    spark = scan_df.sparkSession
    task_bytes = _get_task_bytes(spark)
    _, table_bytes = Storage(spark, path).usage(path)
    if table_bytes <= task_bytes:
        return scan_df
    task_row_limit = task_bytes // _BYTES_PER_ROW
    counts_df = scan_df.groupBy(F.spark_partition_id().alias("task")).count()
    max_rows, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
    if not total_rows or max_rows <= task_row_limit:
        return scan_df
    num_partitions = max(
        2 * total_rows // task_row_limit + 1, spark.sparkContext.defaultParallelism
    )
    block_key = F.hash(
        "_metadata.file_name", F.floor(F.col("_metadata.row_index") / _ROWS_PER_BLOCK)
    )
    return (
        scan_df.withColumn("_stretch", block_key)
        .repartition(num_partitions, "_stretch")
        .drop("_stretch")
    )


def exceeds_broadcast_threshold(spark: SparkSession, path: str) -> bool:
    """Return whether auto-broadcast is enabled and the table at a path exceeds its threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip()
    _, table_bytes = Storage(spark, path).usage(path)
    return not threshold.startswith("-") and table_bytes > _parse_byte_size(
        spark, threshold
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(spark, spark.conf.get(TASK_BYTES_KEY, _DEFAULT_TASK_BYTES))


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
