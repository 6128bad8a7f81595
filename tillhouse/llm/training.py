"""Helpers for label resolution, bounded sampling and model fitting."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.batches import Batches, Columns, map_batches
from tillhouse.llm.documents import doc_id

Model = TypeVar("Model")


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicts."""
    label = F.col("label").try_cast("int")
    return (
        labels.select(doc_id(), label.alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def draw_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows by row hash, so the result is independent of partitioning.

    A pre-filter reduces the input to a small multiple of ``size`` to keep the final sort cheap.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns, F.lit(seed)), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(row_hash <= fraction * 2**63).orderBy(row_hash).limit(size)


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model to a bounded sample on an executor, collecting only the model to the driver."""

    def fit_partition(batches: Batches) -> Iterator[Columns]:
        if batch_list := list(batches):
            yield ([pickle.dumps(fit(pa.Table.from_batches(batch_list)))],)

    model_rows = map_batches(
        sample.repartition(1), fit_partition, "model binary"
    ).collect()
    if not model_rows:
        return fit(to_arrow_schema(sample.schema).empty_table())
    return pickle.loads(model_rows[0].model)
