"""Atomic, named batch writes to a folder.

A batch is written to a hidden staging folder and then renamed to ``batch=<number>-<since>-<name>``.
Readers therefore never see a partial write, and retrying the same batch name after a restart is
idempotent. Like a streaming checkpoint, this requires atomic renames.

A single marker under ``_head`` points to the latest commit. Writers use optimistic concurrency control:
each commits by renaming the marker it read at the start, so only one of two concurrent writers succeeds.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from hirestream.sources.folders import Folder

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\d+)-(\d+)-(.+)")
_MARKER_PATTERN = re.compile(r"(\w+)@(.+)@(batch=.+)")


class ConcurrentWriteError(OSError):
    """Raised when another writer commits first. This write is not committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Batch:
    """A committed write that supersedes any earlier batches numbered ``since`` or higher."""

    number: int
    since: int
    name: str
    folder: Folder

    @property
    def is_rewrite(self) -> bool:
        """Whether the batch supersedes earlier batches rather than appending to them."""
        return self.since < self.number


@dataclass(frozen=True)
class Head:
    """A snapshot of the latest commit: its ``marker`` in the ``markers`` folder, and its ``batch``."""

    markers: Folder
    marker: str | None = None
    batch: Batch | None = None


def _parse_batch_folder(folder: Folder) -> Batch | None:
    match = _BATCH_FOLDER_PATTERN.fullmatch(folder.name)
    return match and Batch(int(match[1]), int(match[2]), match[3], folder)


def _list_committed_batches(folder: Folder) -> list[Batch]:
    return [
        batch
        for name in folder.children()
        if (batch := _parse_batch_folder(folder / name))
    ]


def _split_live_and_superseded(folder: Folder) -> tuple[list[Batch], list[Batch]]:
    live, superseded = [], []
    for batch in _list_committed_batches(folder):
        while live and live[-1].number >= batch.since:
            superseded.append(live.pop())
        live.append(batch)
    return live, superseded


def live_batches(folder: Folder) -> list[Batch]:
    """List the committed batches that have not been superseded, oldest first."""
    return _split_live_and_superseded(folder)[0]


def list_superseded_batches(folder: Folder) -> list[Batch]:
    """List the batches superseded by a later rewrite. Only in-flight reads still need them."""
    return _split_live_and_superseded(folder)[1]


def _finish(staging: Folder, batch: Batch) -> None:
    (batch.folder.parent / "_names" / batch.name).make()
    if not staging.rename(batch.folder) and not batch.folder.exists():
        raise OSError(f"Cannot rename {staging.location} to {batch.folder.location}")


def read_head(folder: Folder) -> Head:
    """Read the latest commit, completing it if its writer failed right after renaming the marker."""
    markers = folder / "_head"
    match = next(filter(None, map(_MARKER_PATTERN.fullmatch, markers.children())), None)
    if not match:
        return Head(markers)
    attempt_id, table_name, batch_folder_name = match.groups()
    table_folder = folder if table_name == folder.name else folder.parent / table_name
    staging = table_folder / "_staging" / attempt_id
    batch = _parse_batch_folder(table_folder / batch_folder_name)
    if staging.exists():
        _finish(staging, batch)
    return Head(markers, match[0], batch)


def newest_batch(folder: Folder, head: Head) -> Batch | None:
    """Return the folder's latest batch, listing the folder only if ``head`` does not point to a batch in it."""
    if head.batch and head.batch.folder.parent.name == folder.name:
        return head.batch
    return next(reversed(_list_committed_batches(folder)), None)


def has_batch(folder: Folder, name: str | None) -> bool:
    """Return whether a batch with this name has been committed."""
    return name is not None and (folder / "_names" / name).exists()


def commit_batch(
    folder: Folder,
    write_fn: Callable[[Folder, int], None],
    name: str | None = None,
    since: int | None = None,
    head: Head | None = None,
) -> None:
    """Write the next batch with ``write_fn(target, number)`` and commit it, unless ``name`` already exists.

    If ``since`` is given, the new batch supersedes all existing batches from that number onwards.
    The commit fails if another writer has committed since ``head``, which defaults to the current head.
    """
    head = head or read_head(folder)
    if has_batch(folder, name):
        return
    attempt_id = uuid.uuid4().hex
    latest_batch = newest_batch(folder, head)
    number = latest_batch.number + 1 if latest_batch else 0
    batch = _parse_batch_folder(
        folder
        / f"batch={number:010d}-{number if since is None else since}-{name or attempt_id}"
    )
    staging = folder / "_staging" / attempt_id
    marker = f"{attempt_id}@{folder.name}@{batch.folder.name}"
    write_fn(staging, number)

    if head.marker:
        committed = (head.markers / head.marker).rename(head.markers / marker)
    else:
        initial_head = folder / "_staging" / f"{attempt_id}-head"
        (initial_head / marker).make()
        head.markers.parent.make()
        committed = (
            initial_head.rename(head.markers) and (head.markers / marker).exists()
        )
    if not committed:
        raise ConcurrentWriteError(
            f"Another writer committed while this one wrote to {folder.location}."
        )
    _finish(staging, batch)
