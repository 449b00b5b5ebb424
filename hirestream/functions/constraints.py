"""Constraint definitions and row-level validation checks for the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, length, lit, translate, when

# Maximum length of each candidate string column, in code points.
TEXT_LIMITS = {
    "full_name": 100,
    "gender": 10,
    "email": 100,
    "phone": 50,
    "city": 100,
    "country": 100,
    "nationality": 10,
}

_UUID = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def first_reason(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to true, or null if none does."""
    return coalesce(*(when(failed, reason) for reason, failed in checks.items()))


def is_uuid(column: Column) -> Column:
    """Check whether the entire string is a UUID (8-4-4-4-12 hexadecimal digits, case-insensitive)."""
    return column.rlike(_UUID)


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only, which is sufficient for UUIDs.

    Avoids ``lower``, whose first call in a JVM spends several seconds building Unicode case tables.
    """
    return translate(column, ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Constraints:
    """Table constraints beyond the primary key ``id``. ``references`` maps foreign keys to their parent tables."""

    text_limits: Mapping[str, int]
    unique: str | None = None
    references: Mapping[str, str] = field(default_factory=dict)
    uuids: tuple[str, ...] = ()

    def has_valid_id(self) -> Column:
        """Check that ``id`` is non-null and, if the table requires it, a UUID. Never returns null."""
        return (
            is_uuid(col("id")).eqNullSafe(True)
            if "id" in self.uuids
            else col("id").isNotNull()
        )

    def is_too_long(self) -> Column:
        """Check whether any string column exceeds its length limit. Never returns null."""
        return greatest(
            lit(False),
            *(length(name) > limit for name, limit in self.text_limits.items())
        )


# Listed in dependency order: each table comes after the tables it references.
CONSTRAINTS = {
    "positions": Constraints({"name": 100}, unique="name"),
    "candidates": Constraints(TEXT_LIMITS, unique="email", uuids=("id",)),
    "applications": Constraints(
        {"status": 20},
        references={"candidate_id": "candidates", "position_id": "positions"},
        uuids=("candidate_id",),
    ),
}


def candidate_rejection_reason() -> Column:
    """Return a candidate's first row-level constraint violation, or null if there is none."""
    return first_reason(
        missing_id=col("id").isNull(),
        malformed_id=~is_uuid(col("id")),
        too_long=CONSTRAINTS["candidates"].is_too_long(),
    )
