"""Fault injection: fail a job at a chosen write to simulate a killed process."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from ridelake.sinks.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_at(
    table_name: str, write: str = "replace_partitions", after: int = 0
) -> Iterator[None]:
    """Fail writes to ``table_name`` once ``after`` of them have succeeded, and expect the enclosed job to crash."""
    original_write = getattr(Table, write)
    call_counter = count()

    def failing_write(table: Table, df):
        if table.path.endswith(f"/{table_name}") and next(call_counter) >= after:
            raise SimulatedCrash("stopped on purpose")
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(Table, write, failing_write)
        yield
