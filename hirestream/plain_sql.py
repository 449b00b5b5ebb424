"""Plain SQL reference implementations of the queries.

The ``.sql`` file next to each query targets DuckDB and reads views named after the tables in the
data folder. It is not designed to scale and shares no code with the Spark version, so the tests
use it as an independent check.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Shared CTEs that other statements may select from, each listed after its dependencies.
_SHARED_RELATIONS = (
    "payload_fields",
    "application_events",
    "candidate_events",
    "metric_updates",
    "current_metrics",
    "response_profiles",
    "valid_profiles",
    "checked_loads",
    "application_metrics",
)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a SQL reference implementation."""
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Load the query's SQL, adding the shared relations it depends on as CTEs."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    for relation in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b(FROM|JOIN) {relation}\b", statement):
            definition = _find_sql_files()[relation].read_text(encoding="utf-8")
            statement = f"WITH {relation} AS MATERIALIZED (\n{definition})\nSELECT * FROM (\n{statement})\n"
    return statement
