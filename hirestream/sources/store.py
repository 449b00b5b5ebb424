"""Storage for one deployment of the hiring service: its tables, topics and checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from hirestream import schemas
from hirestream.plans.scratch import create_scratch_folder
from hirestream.sources.batches import Head, read_head, list_superseded_batches
from hirestream.sources.folders import Folder
from hirestream.sources.jdbc import JdbcTable
from hirestream.sources.tables import FolderTable, AppendTable, Table
from hirestream.sources.topics import Topic, open_topic

# Event topic names.
CANDIDATE_TOPIC = "candidates_topic"
APPLICATION_TOPIC = "applications_topic"

_TABLE_SCHEMAS = {
    "candidate": schemas.CANDIDATE,
    "position": schemas.POSITION,
    "application": schemas.APPLICATION,
}


@dataclass(frozen=True)
class Store:
    """Storage for all job output, rooted at ``folder``.

    ``topics_at`` overrides the topic location with another directory or ``kafka://host:port``, and
    ``database_url`` puts the candidate, position and application tables in a JDBC database.
    """

    folder: Folder
    topics_at: str | None = None
    database_url: str | None = None
    pinned_heads: Mapping[str, Head] = field(default_factory=dict, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared checkpoint directory."""
        return cls(create_scratch_folder(spark))

    def pinned(self) -> Store:
        """Return a copy with optimistic locking, for jobs that read stored tables and write each at most once.

        To prevent lost updates, a write fails if another job has written to the table since this call.
        """
        return replace(
            self,
            pinned_heads={
                name: read_head(self.folder / "tables" / name)
                for name in _TABLE_SCHEMAS
            },
        )

    @property
    def candidates(self) -> Table:
        """The candidate table."""
        return self._stored("candidate")

    @property
    def positions(self) -> Table:
        """The position table."""
        return self._stored("position")

    @property
    def applications(self) -> Table:
        """The application table."""
        return self._stored("application")

    def stored_tables(self) -> dict[str, Table]:
        """Return the three stored tables, keyed by their names in a data directory."""
        return {
            "applications": self.applications,
            "candidates": self.candidates,
            "positions": self.positions,
        }

    def read_stored(self) -> dict[str, DataFrame]:
        """Read the current rows of the three stored tables."""
        return {name: table.read() for name, table in self.stored_tables().items()}

    def rewrite(self, name: str, df: DataFrame, **audit_columns: DataType) -> DataFrame:
        """Atomically overwrite a stored table and return the written rows.

        ``audit_columns`` record what the job did to each row. They are persisted with the data
        so that reporting needs no recomputation, but are hidden from regular readers of the table.
        """
        if self.database_url:
            # A JDBC overwrite would drop the table and its constraints outside a transaction.
            raise ValueError(
                f"Table {name} is in a database, where jobs only read and append."
            )
        table = self.table(
            name, schemas.build_schema(_TABLE_SCHEMAS[name], **audit_columns)
        )
        replace(table, pinned_head=self.pinned_heads.get(name)).replace(df)
        return table.read()

    def table(self, name: str, schema: StructType) -> FolderTable:
        """Return a Parquet table without auto-compaction."""
        return FolderTable(self.folder / "tables" / name, schema)

    def growing_table(
        self, name: str, schema: StructType, divided_by: Sequence[str] = ()
    ) -> AppendTable:
        """Return a Parquet table that auto-compacts as batches are appended."""
        return AppendTable(self.folder / "tables" / name, schema, divided_by)

    def quarantine(self, name: str, schema: StructType) -> AppendTable:
        """Return the quarantine table for rejected rows, with ``schema`` plus a ``reason`` column."""
        return AppendTable(
            self.folder / "quarantine" / name,
            schemas.build_schema(schema, reason=schemas.STRING),
        )

    def topic(self, name: str, batch_size: int | None = None) -> Topic:
        """Open the named topic."""
        root = self.topics_at or (self.folder / "topics").location
        return open_topic(self.folder.spark, f"{root.rstrip('/')}/{name}", batch_size)

    def checkpoint(self, job_name: str) -> str:
        """Return the default checkpoint location for a streaming job."""
        return (self.folder / "checkpoints" / job_name).location

    def superseded(self) -> list[str]:
        """List the batch directories superseded by overwrites and compactions, for a retention job to delete."""
        root_dirs = (self.folder / "tables", self.folder / "quarantine")
        table_dirs = (
            root_dir / name for root_dir in root_dirs for name in root_dir.children()
        )
        return sorted(
            batch.folder.location
            for table_dir in table_dirs
            for batch in list_superseded_batches(table_dir)
        )

    def _stored(self, name: str) -> Table:
        if self.database_url:
            return JdbcTable(
                self.folder.spark, self.database_url, name, _TABLE_SCHEMAS[name]
            )
        return replace(
            self.growing_table(name, _TABLE_SCHEMAS[name]),
            pinned_head=self.pinned_heads.get(name),
        )
