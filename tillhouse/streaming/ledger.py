"""Track which version of each sale a stream has aggregated, so a correction can retract it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import SALES
from tillhouse.operators.changes import (
    find_conflicting_keys,
    get_upserted_rows,
    find_changes,
)
from tillhouse.operators.cleaning import clean, keep_latest
from tillhouse.operators.joins import build_key_filter, union_all
from tillhouse.runtime import materialise, releasing_scratch
from tillhouse.sources.retention import RetentionPolicy
from tillhouse.sources.tables import BatchLog, Table

BATCHES_PER_SNAPSHOT = 256


class SalesLedger:
    """A snapshot with one row per sale, clustered by key, plus a change log of later batches.

    All files are sorted by key, so a batch reads only the ranges that could contain its keys.
    The log is periodically compacted into the snapshot to keep the file count low.
    """

    def __init__(
        self, spark: SparkSession, path: str, batches: int = BATCHES_PER_SNAPSHOT
    ):
        self._log = BatchLog(spark, path)
        self._snapshot = Table(spark, f"{path}_snapshot", retention=RetentionPolicy(0))
        self._batches_per_snapshot = batches

    def post(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently record the changes from a batch of raw sales and return them."""
        if batch_id - self._first_recent() >= self._batches_per_snapshot:
            self._fold_before(batch_id)
        with releasing_scratch(self._log.spark):
            existing_df, conflict_filter = self._copies_before(batch_id), None
            if existing_df is not None:
                candidates_df = materialise(
                    build_key_filter(batch_df, SALES.key, rough=True)(existing_df)
                )
                conflict_filter = find_conflicting_keys(batch_df, candidates_df, SALES)
                existing_df = keep_latest(conflict_filter.passing(candidates_df), SALES)
            incoming_df = clean(
                batch_df,
                SALES,
                through="revenue_eur",
                keys_first=True,
                contested=conflict_filter,
            )
            changes_df = find_changes(existing_df, incoming_df, SALES, conflict_filter)
            return self._log.append(
                batch_id, changes_df.sortWithinPartitions(SALES.key)
            )

    def _first_recent(self) -> int:
        return self._snapshot.properties().get("batch_id", -1) + 1

    def _copies_before(self, batch_id: int) -> DataFrame | None:
        dfs = [self._snapshot.read()] if self._snapshot.exists() else []
        if (
            changes_df := self._log.read_batches(range(self._first_recent(), batch_id))
        ) is not None:
            dfs.append(get_upserted_rows(changes_df))
        return union_all(dfs) if dfs else None

    def _fold_before(self, batch_id: int) -> None:
        if (versions_df := self._copies_before(batch_id)) is not None:
            latest_df = keep_latest(versions_df, SALES).orderBy(SALES.key)
            self._snapshot.overwrite(latest_df, batch_id=batch_id - 1)
            self._log.release_before(batch_id)
