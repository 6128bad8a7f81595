"""Change detection for upserting incoming rows into a silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.operators.cleaning import HAS_KEY_CONFLICT, dedup_sort_key, with_calendar
from tillhouse.operators.joins import (
    KeyMembershipFilter,
    force_shuffle_join,
    find_duplicate_keys,
    union_all,
)

INSERTED = "inserted"
UPDATED = "updated"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"


def find_conflicting_keys(
    raw: DataFrame, stored: DataFrame, dataset: Dataset
) -> KeyMembershipFilter:
    """Build a filter for keys duplicated in ``raw`` or shared with ``stored``, using one count."""
    keys = union_all(
        df.select(F.col(dataset.key).cast("string")) for df in (raw, stored)
    )
    return find_duplicate_keys(keys, dataset.key)


def find_changes(
    current: DataFrame | None,
    incoming: DataFrame,
    dataset: Dataset,
    conflict_filter: KeyMembershipFilter | None = None,
) -> DataFrame:
    """Return the rows to add to and remove from a table, each with its ``action``.

    Both inputs must have one clean row per key; ``current`` is None if the table does not exist
    yet. A new key is 'inserted'. A row that supersedes the stored one is 'updated', and the stored
    row is 'withdrawn'. Other rows produce no change, so the result is independent of load order.

    ``conflict_filter`` must match at least the keys present in both inputs. If given, only matching
    rows are shuffled for comparison. It is not reapplied to rows that were cleaned with it.
    """
    if current is not None and conflict_filter is not None:
        if HAS_KEY_CONFLICT in incoming.columns:
            conflicting = incoming.filter(HAS_KEY_CONFLICT)
            non_conflicting = incoming.filter(~F.col(HAS_KEY_CONFLICT))
        else:
            conflicting = conflict_filter.passing(incoming)
            non_conflicting = conflict_filter.others(incoming)
        resolved = find_changes(conflict_filter.passing(current), conflicting, dataset)
        return resolved.unionByName(find_changes(None, non_conflicting, dataset))

    attributes = [name for name in dataset.attributes if name in incoming.columns]
    value_cols = [*attributes, "received_at"]
    if current is None:
        inserted = incoming.select(
            dataset.key, *value_cols, F.lit(INSERTED).alias("action")
        )
        return with_calendar(inserted, dataset)

    new = incoming.select(dataset.key, F.struct(*value_cols).alias("new"))
    old = current.select(dataset.key, F.struct(*value_cols).alias("old"))
    is_new_key = F.isnull("old")
    upserts = new.join(force_shuffle_join(old), dataset.key, "left").filter(
        is_new_key
        | (dedup_sort_key(attributes, "new.") < dedup_sort_key(attributes, "old."))
    )
    actions = F.when(is_new_key, F.lit([INSERTED])).otherwise(
        F.lit([UPDATED, WITHDRAWN])
    )
    row = F.when(F.col("action") == WITHDRAWN, F.col("old")).otherwise(F.col("new"))
    changes = upserts.withColumn("action", F.explode(actions)).withColumn("row", row)
    return with_calendar(changes.select(dataset.key, "row.*", "action"), dataset)


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a change set."""
    return changes.filter(F.col("action") != WITHDRAWN)


def change_sign() -> Column:
    """Return a change's sign for incremental aggregation: -1 for a withdrawn row, otherwise 1."""
    return F.when(F.col("action") == WITHDRAWN, -1).otherwise(1)


def signed_amount(amount: Column) -> Column:
    """Return ``amount`` for incremental aggregation, negated if the row is withdrawn."""
    return F.when(F.col("action") == WITHDRAWN, -amount).otherwise(amount)
