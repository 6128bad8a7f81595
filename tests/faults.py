"""Fault injection that simulates a node failure between two steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tillhouse.sources.storage import Storage

_MESSAGE = "stopped for the test"


@contextmanager
def stopped_before_moving_to(ending: str, for_good: bool = True) -> Iterator[None]:
    """Fail the first move to a path with the suffix ``ending``, and expect the job to raise.

    If ``for_good`` is true, all later moves fail too, preventing cleanup. Otherwise only one fails.
    """
    original_move, failed_targets = Storage.move, []

    def move_or_fail(storage: Storage, source: str, target: str) -> None:
        if for_good if failed_targets else target.endswith(ending):
            failed_targets.append(target)
            raise OSError(_MESSAGE)
        original_move(storage, source, target)

    with mock.patch.object(Storage, "move", move_or_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
