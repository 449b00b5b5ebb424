"""Batch validation of incoming rows against the tables' key and length constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from hirestream.functions.constraints import (
    CONSTRAINTS,
    TEXT_LIMITS,
    ascii_lower,
    first_reason,
    is_uuid,
)
from hirestream.operators.first_come import grant_first_come
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import with_exists_flag, lookup_join, sample_for_skew
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_keys


def check_primary_key(loads: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the incoming rows whose id is missing, malformed, already stored or used by an earlier row."""
    key = when(is_uuid(col("id")), ascii_lower("id")).alias("candidate_id")
    stored_keys = candidate_keys(candidates).withColumn("is_stored", lit(True))
    first_loads = (
        loads.groupBy(key).agg(F.min("load_id").alias("first_load_id")).dropna()
    )
    incoming_df = loads.select("load_id", "id").distinct().select("*", key)
    reason = first_reason(
        missing=col("id").isNull(),
        malformed=col("candidate_id").isNull(),
        stored=col("is_stored"),
        repeated=col("first_load_id") < col("load_id"),
    )
    key_lookup = first_loads.join(stored_keys, "candidate_id", "left")
    joined_df = lookup_join(
        incoming_df,
        key_lookup,
        "candidate_id",
        probed=sample_for_skew(loads).select(key),
    )
    return joined_df.select(
        "load_id", "id", reason.alias("problem"), "first_load_id"
    ).dropna(subset="problem")


def check_unique_email(loads: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the emails used by more than one candidate across the stored and incoming rows."""
    incoming_df = loads.select("id", "email", "load_id").distinct()
    combined_df = union_by_name([incoming_df, candidates.select("id", "email")]).dropna(
        subset=["id", "email"]
    )
    candidate_emails = combined_df.groupBy("email", lower("id").alias("id")).agg(
        count("load_id").alias("loads"),
        bool_or(col("load_id").isNull()).alias("is_stored"),
    )
    email_stats = candidate_emails.groupBy("email").agg(
        count("*").alias("candidate_count"),
        F.sum("loads").alias("load_count"),
        F.min(when(col("is_stored"), col("id"))).alias("stored_id"),
    )
    return email_stats.where(col("candidate_count") > 1)


def check_lengths(loads: DataFrame) -> DataFrame:
    """Return one row for each incoming row and column whose value exceeds the length limit."""
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_length"),
            length(name).alias("actual_length"),
        )
        for name, limit in TEXT_LIMITS.items()
    ]
    lengths = loads.select("load_id", inline(array(*length_structs)))
    return lengths.where(col("actual_length") > col("max_length")).distinct()


def check_foreign_keys(
    df: DataFrame, candidates: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the distinct rows that reference an unknown candidate or position. Null keys are allowed."""
    flagged_df = with_exists_flag(df, candidate_keys(candidates), "has_candidate")
    flagged_df = with_exists_flag(
        flagged_df, position_keys(positions), "has_position", sample_for_skew(df)
    )
    validated_df = flagged_df.select(
        *df.columns,
        (col("candidate_id").isNotNull() & ~col("has_candidate")).alias(
            "unknown_candidate"
        ),
        (col("position_id").isNotNull() & ~col("has_position")).alias(
            "unknown_position"
        ),
    )
    return validated_df.where(
        col("unknown_candidate") | col("unknown_position")
    ).distinct()


def validate_inserts(
    inserts: DataFrame, table: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Simulate sequential inserts into ``table`` and return each ``turn`` with its rejection ``reason``.

    Rows with the same ``turn`` are duplicates. A rejected row never blocks a later insert. ``tables``
    holds the current rows of the target table and of the tables it references.
    """
    rules = CONSTRAINTS[table]
    unique_cols = [rules.unique] if rules.unique else []
    row_error = first_reason(bad_id=~rules.has_valid_id(), too_long=rules.is_too_long())
    inserts = inserts.select(
        "turn", "id", *unique_cols, *rules.references, row_error.alias("fault")
    )

    stored_keys = {name: tables[table].select(name) for name in ("id", *unique_cols)}
    stored_keys |= {
        name: tables[parent].select(col("id").alias(name))
        for name, parent in rules.references.items()
    }
    skew_sample = sample_for_skew(inserts)
    inserts = inserts.distinct()
    for name, keys_df in stored_keys.items():
        inserts = with_exists_flag(
            inserts, keys_df.distinct(), f"has_{name}", skew_sample
        )
    violations = [col(f"has_{name}") for name in unique_cols]
    violations += [
        col(name).isNotNull() & ~col(f"has_{name}") for name in rules.references
    ]
    is_rejected = greatest(col("fault").isNotNull(), "has_id", *violations)
    inserts = materialize(
        inserts.select(
            "turn", "id", *unique_cols, "fault", "has_id", is_rejected.alias("barred")
        )
    )

    eligible_df = inserts.where(~col("barred"))
    if rules.unique:
        # Nulls never violate a unique constraint, so give each a placeholder that no other row can have.
        unique_key = coalesce(
            concat(lit("@"), rules.unique), col("turn").cast("string")
        )
        accepted_ids = grant_first_come(
            eligible_df.select("turn", "id", unique_key).toDF("turn", "a", "b")
        ).select("a", "turn")
    else:
        accepted_ids = eligible_df.groupBy("id").agg(F.min("turn"))

    key_violation = (
        when(col("holder") == col("turn"), None)
        .when(col("has_id") | (col("holder") < col("turn")), "duplicate_id")
        .otherwise("duplicate_value" if rules.unique else "unknown_reference")
    )
    return lookup_join(inserts, accepted_ids.toDF("id", "holder"), "id").select(
        "turn", coalesce("fault", key_violation).alias("reason")
    )


def simulate_inserts(loads: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the outcome of each incoming row as if inserted into a database in ``load_id`` order."""
    inserts = loads.withColumns({"turn": col("load_id"), "id": ascii_lower("id")})
    outcomes = validate_inserts(inserts, "candidates", {"candidates": candidates}).toDF(
        "load_id", "outcome"
    )
    outcome_by_reason = {
        "bad_id": "invalid",
        "too_long": "invalid",
        "duplicate_value": "duplicate_email",
    }
    return outcomes.replace(outcome_by_reason, subset="outcome").fillna(
        "accepted", "outcome"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null values in each column, and how many of those are blank strings."""

    def build_column_stats(name: str, dtype: str) -> Column:
        is_blank = trim(name) == "" if dtype == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
            count_if(is_blank).alias("blank_count"),
        )

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        stats_df = df.agg(
            array(*(build_column_stats(*column) for column in df.dtypes)).alias(
                "columns"
            )
        )
        return stats_df.select(lit(table).alias("table_name"), inline("columns"))

    profiles = union_by_name(profile_table(table, df) for table, df in tables.items())
    return profiles.withColumn("filled_share", try_divide("filled_count", "row_count"))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming candidate rows that violate the primary key."""
    return check_primary_key(
        *read_tables(spark, data_dir, "candidate_loads", "candidates")
    )


def unique_email_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses used by more than one candidate."""
    return check_unique_email(
        *read_tables(spark, data_dir, "candidate_loads", "candidates")
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incoming candidate values that exceed their column's declared length."""
    return check_lengths(read_table(spark, data_dir, "candidate_loads"))


def orphan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application requests that violate a foreign key."""
    requests, *parents = read_tables(
        spark, data_dir, "application_requests", "candidates", "positions"
    )
    return check_foreign_keys(
        requests.select("request_id", "candidate_id", "position_id"), *parents
    )


def replay_candidate_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows of the full load a database would accept, and why it would reject the others."""
    return simulate_inserts(
        *read_tables(spark, data_dir, "candidate_loads", "candidates")
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored column's completeness, showing how many rows null-skipping aggregates would ignore."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    )
