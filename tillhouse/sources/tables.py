"""Tables stored as plain directories of files that any Spark job can read.

Spark's overwrite mode clears a directory before writing, so a failed job destroys the table.
Here new data is written to ``_staging`` next to the table and only moved into place once it is
complete. Replaced data is archived under ``_history``. If a move fails, earlier moves are rolled
back. If the job crashes mid-commit, the table directory is either complete or absent, so readers
never see partial data. Tables assume a single writer and storage with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_all
from tillhouse.sources.registration import CatalogRegistration, identifier
from tillhouse.sources.retention import RetentionPolicy
from tillhouse.sources.sizing import configure_partition_sizes
from tillhouse.sources.storage import Storage

log = logging.getLogger(__name__)

PARQUET_CODEC = "zstd"

_PROPERTIES_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILE_BYTES = 512 << 10


class SchemaMismatch(ValueError):
    """The incoming schema does not match the table's schema."""


def find_schema_differences(expected: StructType, actual: StructType) -> list[str]:
    """List the differences between two schemas, ignoring column order and nullability."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    differences = [
        f"missing column {name}" for name in expected_types if name not in actual_types
    ]
    for name, data_type in actual_types.items():
        if actual.names.count(name) > 1:
            differences.append(f"repeated column {name}")
        elif name not in expected_types:
            differences.append(f"unexpected column {name}")
        elif data_type != expected_types[name]:
            differences.append(
                f"column {name} is {data_type}, not {expected_types[name]}"
            )
    return differences


class Table:
    """A table that supports full and partition-level overwrites.

    Args:
        spark: The session to read and write with.
        path: The table's directory.
        partition_by: Integer or date columns to partition by.
        file_format: One of Spark's file formats.
        sort_by: Columns to sort each file by, enabling data skipping for filters on them.
        registration: The catalog entry to keep in sync on every write.
        retention: The history retention policy; by default all history is kept.
        options: Reader and writer options for the file format.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        *,
        sort_by: Sequence[str] = (),
        registration: CatalogRegistration | None = None,
        retention: RetentionPolicy | None = None,
        **options: str | bool,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._sort_by = tuple(sort_by)
        self._registration = registration
        self._retention = retention
        self._options = options
        if file_format == "parquet":
            self._options.setdefault("compression", PARQUET_CODEC)
        self._storage = Storage(spark, path)
        self.path = self._storage.qualified(path)
        parent, name = posixpath.split(self.path)
        self._staging = f"{parent}/_staging/{name}"
        self._history = f"{parent}/_history/{name}"
        self._ready_table = f"{self._staging}/ready-table"
        self._ready_partitions = f"{self._staging}/ready-partitions"
        self._opened = f"{self._staging}/opened"

    def exists(self) -> bool:
        """Return whether the table has been written; an empty directory does not count."""
        return bool(self.properties() or self._storage.names(self.path))

    def properties(self) -> dict:
        """Return the last write's ``schema``, unique ``version`` and any custom metadata.

        ``origin`` is the version of the last full overwrite. The result is empty if the table
        does not exist or was written by another tool.
        """
        for path in (
            self._ready_table,
            self._ready_partitions,
            self._opened,
            self.path,
        ):
            if self._storage.exists(f"{path}/{_PROPERTIES_FILE}"):
                return json.loads(self._storage.read_text(f"{path}/{_PROPERTIES_FILE}"))
        return {}

    def has_unfinished_write(self) -> bool:
        """Return whether fully staged data still needs to be committed by :meth:`finish_write`."""
        return self._newest_folder() != self.path

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether the last write recorded this or a later ``batch_id``. Writer use only."""
        self.finish_write()
        return self.properties().get("batch_id", -1) >= batch_id

    def schema(self) -> StructType:
        """Return the table's schema."""
        if schema_json := self.properties().get("schema"):
            return StructType.fromJson(schema_json)
        return self._reader().load(self.path).schema

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions (see :meth:`partitions_of`).

        A write that was interrupted mid-commit is read as if it had completed.
        """
        schema = self.schema()
        latest_path = self._newest_folder()
        configure_partition_sizes(self.spark, latest_path)
        reader = self._reader().schema(schema)
        df = reader.load(latest_path)
        if latest_path == self._ready_partitions:
            is_replaced = self.belongs_in(self._partitions_in(latest_path))
            previous_path = (
                self._opened if self._storage.exists(self._opened) else self.path
            )
            df = df.unionByName(reader.load(previous_path).filter(~is_replaced))
        if partitions is not None:
            df = df.filter(self.belongs_in(partitions))
        return _select_in_schema_order(schema, df)

    def partitions_of(self, *dfs: DataFrame) -> dict[str, list[int]]:
        """Return the partitions, such as ``year=2024/month=1``, that the DataFrames' rows map to.

        Collects only the partition names, sorted, each with one row count per DataFrame.
        """
        values_df = union_all(
            df.select(*self.partition_by, F.lit(i).alias("_side"))
            for i, df in enumerate(dfs)
        )
        counts = F.array(*(F.count_if(F.col("_side") == i) for i in range(len(dfs))))
        counts_df = values_df.groupBy(*self.partition_by).agg(counts.alias("_counts"))
        return dict(sorted(counts_df.select(self._partition, "_counts").collect()))

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of the given partitions."""
        return self._partition.isin(list(partitions))

    def overwrite(self, df: DataFrame, **metadata: str | int | None) -> None:
        """Overwrite the whole table. The DataFrame may be derived from the table itself.

        The metadata is committed atomically with the data and exposed by :meth:`properties`.

        Raises:
            SchemaMismatch: If column names or types differ from the stored table's.
        """
        self.recreate(self._fitted(df), **metadata)

    def recreate(self, df: DataFrame, **metadata: str | int | None) -> None:
        """Like :meth:`overwrite`, but replace the schema instead of enforcing it."""
        self._commit(self._stage(df, metadata), self._ready_table)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        retained_df: DataFrame | None = None,
        **metadata: str | int | None,
    ) -> None:
        """Overwrite partitions, which must cover every row of ``df``, and drop any left empty.

        ``retained_df`` holds existing rows of these partitions to preserve. They are already
        partitioned, so they are only shuffled to compact small files.
        """
        if not self.exists():
            self.overwrite(df, **metadata)
            return
        df = self._fitted(df)
        origin = self.properties().get("origin")
        if retained_df is not None:
            to_compact = set(filter(self._has_small_files, partitions))
            df = df.unionByName(retained_df.filter(self.belongs_in(sorted(to_compact))))
            retained_df = retained_df.filter(
                self.belongs_in(sorted(set(partitions) - to_compact))
            )
        staging_path = self._stage(df, {**metadata, "origin": origin}, retained_df)
        for partition in partitions:
            self._storage.make_folder(f"{staging_path}/{partition}")
        self._commit(staging_path, self._ready_partitions)

    def finish_write(self) -> None:
        """Complete an interrupted commit. Safe to retry if it is itself interrupted."""
        if self.has_unfinished_write():
            with self._closed_to_readers() as move:
                self._swap(move)
        elif self._registration:
            self._registration.release(self.path, bool(self.partition_by))

    def _fitted(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        table_schema = self.schema()
        if differences := find_schema_differences(table_schema, df.schema):
            raise SchemaMismatch("; ".join(differences))
        return _select_in_schema_order(table_schema, df)

    def _has_small_files(self, partition: str) -> bool:
        file_count, total_bytes = self._storage.usage(f"{self.path}/{partition}")
        return total_bytes < file_count * _SMALL_FILE_BYTES

    def _stage(
        self, df: DataFrame, metadata: dict, retained_df: DataFrame | None = None
    ) -> str:
        """Write the data to a new staging directory named after its version and return the path."""
        version = uuid.uuid4().hex
        properties = (
            dict(schema=df.schema.jsonValue(), version=version, origin=version)
            | metadata
        )
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting large partitions.
            df = df.hint("rebalance", *self.partition_by)
        if retained_df is not None:
            df = df.unionByName(retained_df)
        if self._sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self._sort_by)
        staging_path = f"{self._staging}/{version}"
        try:
            writer = df.write.partitionBy(*self.partition_by)
            writer.save(staging_path, self.file_format, **self._options)
        except Exception:
            self._storage.discard(staging_path)
            raise
        self._storage.write_text(
            f"{staging_path}/{_PROPERTIES_FILE}", json.dumps(properties)
        )
        return staging_path

    def _commit(self, staging_path: str, ready_path: str) -> None:
        # Recover an interrupted write only after staging, as the new data may be derived from it.
        self.finish_write()
        change = self._change_by(staging_path, ready_path) if self._retention else None
        with self._closed_to_readers() as move:
            move(staging_path, ready_path)
            archive_path = self._swap(move)
        if change:
            for expired_path in self._retention.expired_by(
                self.path, *change, archive_path
            ):
                self._storage.discard(expired_path)

    def _change_by(
        self, staging_path: str, ready_path: str
    ) -> tuple[tuple, set[str], set[str]]:
        """Return a write's old and new versions, and its replaced and written partitions."""
        existing, written = (
            set(self._partitions_in(path)) for path in (self.path, staging_path)
        )
        replaced = existing if ready_path == self._ready_table else existing & written
        return (
            (self.properties().get("version"), posixpath.basename(staging_path)),
            replaced,
            written,
        )

    @contextmanager
    def _closed_to_readers(self) -> Iterator[Callable[[str, str], None]]:
        if self._registration:
            self._registration.withhold(self.path)
        try:
            with _rollback_moves_on_failure(self._storage) as move:
                yield move
        finally:
            if self._registration and not self.has_unfinished_write():
                self._registration.release(self.path, bool(self.partition_by))

    def _swap(self, move: Callable[[str, str], None]) -> str:
        """Move fully staged data into place and return the archive path of the replaced data."""
        storage = self._storage
        archive_path = f"{self._history}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

        def move_if_exists(source: str, target: str) -> None:
            if storage.exists(source):
                move(source, target)

        if storage.exists(self._ready_table):
            move_if_exists(self.path, archive_path)
            move(self._ready_table, self.path)
            return archive_path
        if storage.exists(ready_path := self._ready_partitions):
            move_if_exists(self.path, self._opened)
            for partition in self._partitions_in(ready_path):
                move_if_exists(
                    f"{self._opened}/{partition}", f"{archive_path}/{partition}"
                )
                if storage.names(f"{ready_path}/{partition}"):
                    move(f"{ready_path}/{partition}", f"{self._opened}/{partition}")
            if storage.exists(f"{ready_path}/{_PROPERTIES_FILE}"):
                move_if_exists(
                    f"{self._opened}/{_PROPERTIES_FILE}",
                    f"{archive_path}/{_PROPERTIES_FILE}",
                )
                move(
                    f"{ready_path}/{_PROPERTIES_FILE}",
                    f"{self._opened}/{_PROPERTIES_FILE}",
                )
            move(ready_path, f"{archive_path}/_finished")
        move(self._opened, self.path)
        return archive_path

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(**self._options)

    def _newest_folder(self) -> str:
        pending_paths = (self._ready_table, self._ready_partitions, self._opened)
        return next(filter(self._storage.exists, pending_paths), self.path)

    @cached_property
    def _partition(self) -> Column:
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _partitions_in(self, path: str) -> list[str]:
        partitions = [""]
        for _ in self.partition_by:
            partitions = [
                posixpath.join(parent, name)
                for parent in partitions
                for name in self._storage.names(f"{path}/{parent}")
            ]
        return partitions


class BatchLog:
    """An append-only table with one directory per batch, which makes replays idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.qualified(path)
        self._schema: StructType | None = None
        self._written_here: list[int] = []

    def batch_ids(self) -> list[int]:
        """Return the sorted ids of all appended batches."""
        return sorted(
            int(name.partition("=")[2]) for name in self._storage.names(self.path)
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        if not self._storage.exists(self._folder(batch_id)):
            staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
            df.write.parquet(staging_path, compression=PARQUET_CODEC)
            self._storage.move(staging_path, self._folder(batch_id))
            self._written_here.append(batch_id)
        self._schema = df.schema
        return self.spark.read.load(self._folder(batch_id), "parquet", self._schema)

    def read(self) -> DataFrame:
        """Read all rows, each with its ``batch_id``."""
        return self.spark.read.load(self.path, "parquet", self._schema)

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Like :meth:`read`, for earlier batches only; return None if there are none."""
        if not any(stored_id < batch_id for stored_id in self.batch_ids()):
            return None
        return self.read().filter(F.col("batch_id") < batch_id)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame | None:
        """Read the given batches, skipping missing ones, without listing the whole table."""
        paths = list(filter(self._storage.exists, map(self._folder, batch_ids)))
        return self.spark.read.load(paths, "parquet", self._schema) if paths else None

    def release_before(self, batch_id: int) -> None:
        """Delete the batches before ``batch_id`` that were written by this instance."""
        while self._written_here and self._written_here[0] < batch_id:
            self._storage.discard(self._folder(self._written_here.pop(0)))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@contextmanager
def _rollback_moves_on_failure(
    storage: Storage,
) -> Iterator[Callable[[str, str], None]]:
    """Yield a move function. If the block raises, roll back its moves in reverse order."""
    completed_moves = []

    def move(source: str, target: str) -> None:
        storage.move(source, target)
        completed_moves.append((source, target))

    try:
        yield move
    except Exception:
        try:
            for source, target in reversed(completed_moves):
                storage.move(target, source)
        except Exception:
            log.exception(
                "a failed write could not be undone; the next write will finish it"
            )
        raise


def _select_in_schema_order(schema: StructType, df: DataFrame) -> DataFrame:
    if df.columns == schema.names:
        return df
    return df.select(*map(identifier, schema.names))
