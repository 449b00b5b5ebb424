"""Outbox pattern: compute rows once, then deliver them to a table, a topic and a quarantine table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize_with_count
from hirestream.sources.tables import FolderTable

DeliveryHandler = Callable[[DataFrame, str], None]


class Outbox:
    """Keeps multiple sinks consistent without a distributed transaction.

    A job commits its results to the journal before writing to any sink. Each delivery handler
    receives the journaled rows and their batch name, and a receipt marks its success. After a restart,
    deliveries without a receipt are replayed from the journal, so results and ids are never recomputed.
    """

    def __init__(self, journal: FolderTable, **handlers: DeliveryHandler) -> None:
        self.journal = journal
        self._deliveries = handlers

    def deliver_pending(self) -> None:
        """Run every delivery that has no receipt yet. Only the latest batch can have pending deliveries."""
        latest_batch = self.journal.newest_batch()
        if not latest_batch or latest_batch.is_rewrite:
            return
        df = self.journal.read([latest_batch])
        receipts_dir = latest_batch.folder / "_receipts"
        completed_sinks = receipts_dir.children()
        for sink, handler in self._deliveries.items():
            if sink not in completed_sinks:
                handler(df, latest_batch.name)
                (receipts_dir / sink).make()

    def send(
        self, decide: Callable[[], DataFrame | None], batch_name: str | None = None
    ) -> None:
        """Finish pending deliveries, then journal and deliver the result of ``decide`` unless the batch exists.

        The commit fails if another job writes to the journal in the meantime, as the result would be stale.
        """
        journal = self.journal.pinned()
        self.deliver_pending()
        if not journal.holds(batch_name) and (result_df := decide()) is not None:
            journal.append(result_df, batch_name)
            self.deliver_pending()

    def undecided(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` is not in the journal, scanning only the key range of ``df``."""
        in_range = col(key).between(*df.agg(F.min(key), F.max(key)).first())
        return lookup_join(
            df, self.journal.read().where(in_range).select(key), key, "left_anti"
        )

    def send_undecided(
        self, df: DataFrame, key: str, decide: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Process and send rows whose ``key`` is new. Pending deliveries finish before ``decide`` runs."""

        def process_new_rows() -> DataFrame | None:
            if not self.journal.newest_batch():
                return decide(df)
            new_df, row_count = materialize_with_count(self.undecided(df, key))
            return decide(new_df) if row_count else None

        self.deliver_pending()
        self.journal.compact()
        self.send(process_new_rows)
