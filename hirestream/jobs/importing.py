"""Load rows into the stored tables, enforcing all constraints and quarantining rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, monotonically_increasing_id

from hirestream.functions.constraints import CONSTRAINTS, ascii_lower
from hirestream.functions.numbers import checksum
from hirestream.jobs.export import check_schema
from hirestream.jobs.setup import create_tables
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.plans.scratch import materialize_with_count, materialize_with_metrics
from hirestream.quality.constraints import validate_inserts
from hirestream.sources.dataset import SCHEMAS
from hirestream.sources.store import Store


def import_rows(
    df: DataFrame, table: str, store: Store, order_by: Sequence[str] = ()
) -> DataFrame:
    """Insert ``df`` with row-by-row semantics, and return its rows with any rejection ``reason``.

    ``df`` must have the table's declared columns, and may have extra ones listed in ``order_by``.
    Without ``order_by``, rows are processed in read order. UUIDs are stored in lower case.
    Re-importing the same rows adds nothing to the table or its quarantine.
    """
    schema = SCHEMAS[table]
    check_schema(
        table, df.drop(*(name for name in order_by if name not in schema.names))
    )
    create_tables(store)
    store = store.pinned()

    lowercase_uuids = {name: ascii_lower(name) for name in CONSTRAINTS[table].uuids}
    sequenced = (df.orderBy(*order_by) if order_by else df).withColumns(
        lowercase_uuids | {"turn": monotonically_increasing_id()}
    )
    staged, row_count, input_checksum = materialize_with_metrics(
        sequenced, count("*"), checksum(*schema.names)
    )
    rejected, rejected_count = materialize_with_count(
        filter_rejected(validate_inserts(staged, table, store.read_stored()))
    )
    validated = staged.join(rejected, "turn", "left").drop("turn")

    # Write the quarantine first: once the table has the rows, a rerun would reject them all as duplicates.
    store.quarantine(f"imported_{table}", schema).append(
        filter_rejected(validated), f"rows{input_checksum}"
    )
    if rejected_count < row_count:
        store.stored_tables()[table].append(accepted(validated))
    return validated
