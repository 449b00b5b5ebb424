"""Time-based split between training and inference data."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

DEFAULT_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)


def submitted_before(cutoff: datetime) -> Column:
    """Return whether an application was submitted before ``cutoff``; false if ``submitted_at`` is null."""
    return coalesce(col("submitted_at") < lit(cutoff), lit(False))
