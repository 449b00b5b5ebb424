"""Audit the stored tables against all their declared constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from hirestream.functions.constraints import CONSTRAINTS, ascii_lower
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize
from hirestream.schemas import STRING, build_schema
from hirestream.sources.dataset import read_table
from hirestream.sources.store import Store

_CONSTRAINT_COLUMNS = ["table_name", "column_name", "rule"]
_VIOLATION_SCHEMA = build_schema(
    table_name=STRING, column_name=STRING, rule=STRING, id=STRING
)


def _find_duplicates(df: DataFrame, value: Column) -> DataFrame:
    """Return the rows whose non-null ``value`` occurs more than once."""
    non_null_df = df.select("id", value.alias("value")).dropna(subset="value")
    duplicate_values = materialize(
        non_null_df.groupBy("value").count().where("count > 1").select("value")
    )
    return lookup_join(non_null_df, duplicate_values, "value", "left_semi")


def _find_violations(
    table: str, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    df, rules = tables[table], CONSTRAINTS[table]

    def to_violations(
        invalid_df: DataFrame, column: Column | str, rule: str
    ) -> DataFrame:
        return invalid_df.select(
            *map(lit, (table, column, rule)), col("id").cast("string")
        ).toDF(*_VIOLATION_SCHEMA.names)

    primary_key = ascii_lower("id") if "id" in rules.uuids else col("id")
    yield to_violations(df.where(~rules.has_valid_id()), "id", "primary_key")
    yield to_violations(
        _find_duplicates(df.where(rules.has_valid_id()), primary_key),
        "id",
        "primary_key",
    )
    if rules.unique:
        yield to_violations(
            _find_duplicates(df, col(rules.unique)), rules.unique, "unique"
        )
    too_long_cols = array(
        *(when(length(name) > limit, name) for name, limit in rules.text_limits.items())
    )
    yield to_violations(
        df.where(rules.is_too_long()), explode(array_compact(too_long_cols)), "length"
    )
    for name, parent in rules.references.items():
        parent_keys = tables[parent].select(col("id").alias(name))
        yield to_violations(
            lookup_join(
                df.select("id", name).dropna(subset=name),
                parent_keys,
                name,
                "left_anti",
            ),
            name,
            "foreign_key",
        )


def _compute_constraint_coverage(table: str, df: DataFrame) -> DataFrame:
    """Count the values covered by each of the table's constraints in a single scan."""
    rules = CONSTRAINTS[table]

    def build_coverage_stats(name: str, rule: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            count("*" if rule == "primary_key" else name).alias("checked_count"),
            (F.max(length(name)) if rule == "length" else lit(None).cast("int")).alias(
                "longest"
            ),
        )

    columns_by_rule = {
        "primary_key": ["id"],
        "unique": [rules.unique] if rules.unique else [],
        "length": rules.text_limits,
        "foreign_key": rules.references,
    }
    checks = array(
        *(
            build_coverage_stats(name, rule)
            for rule, names in columns_by_rule.items()
            for name in names
        )
    )
    return df.agg(checks.alias("checks")).select(
        lit(table).alias("table_name"), inline("checks")
    )


def audit_tables(tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Write all violations to the store's ``constraint_offences`` table and return counts per constraint."""
    report = store.table("constraint_offences", _VIOLATION_SCHEMA)
    report.replace(
        union_by_name(
            df for table in CONSTRAINTS for df in _find_violations(table, tables)
        )
    )
    violation_counts = (
        report.read()
        .groupBy(_CONSTRAINT_COLUMNS)
        .agg(count("*").alias("violation_count"))
    )
    coverage_df = union_by_name(
        _compute_constraint_coverage(table, tables[table]) for table in CONSTRAINTS
    )
    summary_df = coverage_df.join(violation_counts, _CONSTRAINT_COLUMNS, "left").fillna(
        0, "violation_count"
    )
    return summary_df.select(
        *_CONSTRAINT_COLUMNS, "checked_count", "violation_count", "longest"
    )


def audit_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each primary key, unique, length and foreign key constraint."""
    return audit_tables(
        {name: read_table(spark, data_dir, name) for name in CONSTRAINTS},
        Store.scratch(spark),
    )
