"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.arrays import offsets, find_run_starts
from tillhouse.runtime import get_min_parallelism, ship_package

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's batches. It must yield columns in schema order.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless already configured. With long
    texts, Spark's default makes every task hold several 64 MB copies off-heap.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    order: Sequence[str],
    function: Callable[[Batches], Iterable[Columns]],
    schema: str,
    tasks: int = 1,
) -> DataFrame:
    """Shuffle by the integer column ``order[0]`` and apply ``function`` to each group's batches.

    Batches are sorted by the remaining ``order`` columns and streamed, so a group need not fit in
    memory. Groups are distributed across at least ``tasks`` partitions.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in group_by_key(batches, order[0]):
            yield from function(group)

    partitioned_df = rows.repartition(
        max(tasks, get_min_parallelism(rows.sparkSession)), order[0]
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*order), process_groups, schema
    )


def group_by_key(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by a numeric or boolean column into (key, batches) pairs."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*find_run_starts(numbers(batch[column])), batch.num_rows]
            ):
                yield batch[start:end]

    return groupby(iter_slices(), lambda batch: batch[column][0].as_py())


def split_by_bytes(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` holds about ``target_bytes`` in each."""
    for batch in batches:
        byte_offsets = offsets(numbers(pc.binary_length(batch[column])))
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // target_bytes), batch.num_rows]
        ):
            yield batch[start:end]


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = numbers(pc.list_flatten(column))
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, starting a new row at each index in ``starts``."""
    byte_offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def from_blobs(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return the values in a binary column as one flat, zero-copy NumPy array."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    start, end = np.frombuffer(byte_offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)
