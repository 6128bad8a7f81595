"""Silver table upserts that rewrite only the affected month partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.operators.changes import (
    WITHDRAWN,
    find_conflicting_keys,
    get_upserted_rows,
    find_changes,
)
from tillhouse.operators.cleaning import clean, with_load_time
from tillhouse.operators.joins import KeyMembershipFilter, build_key_filter
from tillhouse.runtime import materialise
from tillhouse.sources.tables import Table


def upsert(
    table: Table, raw: DataFrame, dataset: Dataset, loaded_at: datetime | None = None
) -> DataFrame:
    """Merge raw rows into a silver table and return the changes made.

    The result matches cleaning all of the table's input in a single batch, so upserts are
    idempotent, order-independent and safe to retry after an interruption. Only existing rows
    whose key is in the batch are compared, and files without such keys are skipped.

    ``raw`` is scanned up to five times, three of them for the key column only. Materialise it
    first if it is a small subset of a large table.
    """
    table.finish_write()
    if not table.exists():
        incoming = clean(raw, dataset, keys_first=True)
        table.overwrite(with_load_time(incoming, loaded_at))
        return find_changes(None, incoming, dataset)

    # A correction can affect any month, so match on the key alone to find the rows to compare.
    incoming_keys = raw.select(F.col(dataset.key).cast("string"))
    existing_keys = table.read().select(dataset.key, *table.partition_by)
    candidates = materialise(
        build_key_filter(incoming_keys, dataset.key, rough=True)(existing_keys)
    )
    key_filter = find_conflicting_keys(incoming_keys, candidates, dataset)
    partitions = (
        table.partitions_of(key_filter.passing(candidates))
        if table.partition_by
        else None
    )
    existing = table.read(partitions)
    incoming = clean(raw, dataset, contested=key_filter)
    changes = materialise(find_changes(existing, incoming, dataset, key_filter))
    to_insert = with_load_time(get_upserted_rows(changes).drop("action"), loaded_at)
    replace_rows(
        table, changes.filter(F.col("action") == WITHDRAWN), to_insert, [dataset.key]
    )
    return changes


def replace_rows(
    table: Table, to_delete: DataFrame, to_insert: DataFrame, key_cols: Sequence[str]
) -> None:
    """Delete the rows that match ``to_delete`` on ``key_cols``, then add ``to_insert``.

    Both DataFrames must include the table's partition columns. Files in other partitions are not
    modified, and unaffected rows in a rewritten partition bypass the join. Insert-only partitions
    are read once.
    """
    delete_keys = to_delete.select(*key_cols)

    def apply_changes(existing: DataFrame) -> DataFrame:
        retained = existing.join(delete_keys, list(key_cols), "left_anti")
        return retained.unionByName(to_insert, allowMissingColumns=True)

    if not table.exists():
        table.overwrite(to_insert)
    elif not table.partition_by:
        table.overwrite(apply_changes(table.read()))
    elif partitions := table.partitions_of(to_delete, to_insert):
        delete_counts = {
            partition: count for partition, (count, _) in partitions.items() if count
        }
        existing = table.read(partitions)
        key_filter = KeyMembershipFilter(delete_keys, sum(delete_counts.values()))
        has_deletes = table.belongs_in(delete_counts)
        candidates = key_filter.passing(existing.filter(has_deletes))
        unaffected = key_filter.others(existing, has_deletes)
        table.overwrite_partitions(apply_changes(candidates), partitions, unaffected)
