"""Retention of the table history that a long-running job accumulates."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Collection


class RetentionPolicy:
    """Limits how many superseded versions written by the current run are retained per table.

    A stream that rewrites the current month every hour thus keeps a fixed number of copies. Data
    written before the run started is never deleted.
    """

    def __init__(self, versions: int):
        self._versions = versions
        self._written: dict[str, tuple[str, set[str]]] = {}
        self._replaced: defaultdict[str, deque[str]] = defaultdict(deque)

    def expired_by(
        self,
        table_path: str,
        versions: tuple[str | None, str],
        replaced_partitions: Collection[str],
        written_partitions: Collection[str],
        archive_path: str,
    ) -> list[str]:
        """Record a committed write and return the history directories that have now expired.

        Args:
            table_path: The table's directory.
            versions: The table version before and after the write.
            replaced_partitions: The partitions the write replaced; "" for an unpartitioned table.
            written_partitions: The partitions the write produced.
            archive_path: Where the replaced partitions were archived.
        """
        last_version, owned_partitions = self._written.get(table_path, (None, set()))
        if last_version is None or last_version != versions[0]:
            owned_partitions = set()
        elif owned_partitions.issuperset(replaced_partitions):
            self._replaced[table_path].append(archive_path)
        self._written[table_path] = (
            versions[1],
            owned_partitions.union(written_partitions),
        )
        history = self._replaced[table_path]
        return [history.popleft() for _ in range(len(history) - self._versions)]
