"""Parquet tables that commit each append, overwrite or upsert as an atomic batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hirestream.sources.batches import (
    Batch,
    Head,
    commit_batch,
    has_batch,
    live_batches,
    newest_batch,
    read_head,
)
from hirestream.sources.folders import Folder

MergeFunction = Callable[[DataFrame], DataFrame]

_MAX_BATCHES = 16


class Table(Protocol):
    """Common interface for Parquet and database tables."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows. The call is idempotent for a given batch."""


def _cast_to_field(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return df.selectExpr(
        *(_cast_to_field(f"`{field.name}`", field) for field in schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .where("false")
        .selectExpr(*(_cast_to_field("NULL", field) for field in schema))
    )


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table with a declared schema, optionally partitioned by the ``divided_by`` columns.

    Setting ``shares_head_with`` to a sibling table prevents the two from committing concurrently.
    """

    folder: Folder
    schema: StructType
    divided_by: Sequence[str] = ()
    shares_head_with: Folder | None = None
    pinned_head: Head | None = None

    def pinned(self) -> Self:
        """Return a copy with optimistic locking for one write, which fails if another write commits first."""
        return replace(self, pinned_head=self._head())

    def create(self) -> None:
        """Create the table if it does not exist by writing an empty batch that records the schema."""
        if not self.newest_batch():
            self.append(empty_dataframe(self.folder.spark, self.schema), "created")

    def newest_batch(self) -> Batch | None:
        """Return the latest committed batch, if any."""
        return newest_batch(self.folder, self._head())

    def live_batches(self) -> list[Batch]:
        """List the batches in the current snapshot, oldest first, completing any interrupted commit."""
        return live_batches(self.folder) if self.newest_batch() else []

    def holds(self, batch_name: str | None) -> bool:
        """Return whether a batch with this name has been committed."""
        return bool(self.newest_batch()) and has_batch(self.folder, batch_name)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the current snapshot or the given batches. Later writes do not affect the result."""
        batches = self.live_batches() if batches is None else batches
        if not batches:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.location
        )
        return reader.parquet(*(batch.folder.location for batch in batches)).to(
            self.schema
        )

    def read_newest(self) -> DataFrame:
        """Read the latest committed batch."""
        latest = self.newest_batch()
        return self.read([latest] if latest else [])

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows unless a batch with this name has already been committed."""
        self._commit(df, batch_name, since=None)

    def replace(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Overwrite the table, retaining the old files for in-flight readers."""
        self._commit(df, batch_name, since=0)

    def compact(
        self, merge_fn: MergeFunction | None = None, most_batches: int = _MAX_BATCHES
    ) -> None:
        """Compact the most recent batches into one once the table has ``most_batches`` batches.

        Compaction starts at the oldest batch that is no larger than all newer ones combined. Each row is
        therefore rewritten about once per doubling of the table size, however often small batches arrive.
        """
        table = self.pinned()
        batches = self.live_batches()
        if len(batches) < most_batches:
            return
        sizes = [batch.folder.size() for batch in batches]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])), -2
        )
        df = self.read(batches[start_index:])
        table._commit(
            merge_fn(df) if merge_fn else df, None, since=batches[start_index].since
        )

    def _head(self) -> Head:
        return read_head(self.shares_head_with or self.folder)

    def _commit(self, df: DataFrame, batch_name: str | None, since: int | None) -> None:
        df = conform_to_schema(df, self.schema)
        if self.divided_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", *self.divided_by)

        def write_batch(target: Folder, _batch_number: int) -> None:
            df.write.partitionBy(*self.divided_by).parquet(target.location)

        commit_batch(
            self.folder,
            write_batch,
            batch_name,
            since,
            self.pinned_head or self._head(),
        )


class AppendTable(FolderTable):
    """A table that auto-compacts so that long-running streams do not accumulate small batches."""

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows as a new batch. Every sixteenth write first checks whether compaction is needed."""
        latest = self.newest_batch()
        if (
            latest
            and (latest.number + 1) % _MAX_BATCHES == 0
            and not self.pinned_head
            and not self.holds(batch_name)
        ):
            self.compact()
        super().append(df, batch_name)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the incoming data rather than the table size.

    ``merge`` reduces related rows (e.g. to the latest record or a sum) and must not depend on
    batch boundaries. An upsert writes only its own merged rows. Reads merge the pending
    batches, which compaction limits to ``most_pending``.
    """

    table: FolderTable
    merge: MergeFunction
    most_pending: int = _MAX_BATCHES

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert rows unless a batch with this name has already been committed."""
        if not self.table.holds(batch_name):
            self.table.compact(self.merge, self.most_pending)
            self.table.append(
                self.merge(conform_to_schema(df, self.table.schema)), batch_name
            )

    def read(self) -> DataFrame:
        """Read the table, merging any pending batches."""
        pending_batches = self.table.live_batches()
        df = self.table.read(pending_batches)
        return (
            conform_to_schema(self.merge(df), self.table.schema)
            if len(pending_batches) > 1
            else df
        )
