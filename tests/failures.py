"""Helpers for injecting job and task failures and inspecting the files written."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hirestream.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_after(target: object, name: str, calls: int = 1) -> Iterator[None]:
    """Patch a function to raise ``Stopped`` right after its ``calls``-th call completes."""
    original = getattr(target, name)
    call_count = 0

    def crash_after(*args, **kwargs):
        nonlocal call_count
        result = original(*args, **kwargs)
        call_count += 1
        if call_count == calls:
            raise Stopped
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, name, crash_after)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is gone.")

    return df.mapInArrow(yield_then_fail, df.schema)


def list_data_files(store: Store) -> set[Path]:
    """Return all Parquet files in the store's tables and topics."""
    return set(Path(store.folder.location).rglob("*.parquet"))
