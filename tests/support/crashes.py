"""Fault injection for failing a job at a specific write."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tablon.sinks.versioned import VersionedTable


@contextmanager
def crash_at_write(
    table_name: str, number: int = 1, after_it: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the ``number``-th write to the table and assert that the block raises."""
    original_add = VersionedTable.add
    write_counter = itertools.count(1)

    def add_or_crash(table, rows, label):
        should_crash = (
            table.path.endswith(f"/{table_name}") and next(write_counter) == number
        )
        if after_it or not should_crash:
            original_add(table, rows, label)
        if should_crash:
            raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(VersionedTable, "add", add_or_crash)
        yield
