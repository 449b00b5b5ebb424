"""Parse profile responses into validated candidates, store them and publish an event for each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.constraints import ascii_lower, candidate_rejection_reason
from hirestream.functions.numbers import percent
from hirestream.functions.times import utc_date
from hirestream.operators.groups import union_by_name, top_per_key
from hirestream.operators.joins import lookup_join
from hirestream.operators.verdicts import (
    accepted,
    keep_raw_if_rejected,
    filter_rejected,
)
from hirestream.plans.scratch import materialize
from hirestream.schemas import (
    CANDIDATE,
    CANDIDATE_DETAILS,
    PROFILE_RESPONSE,
    STRING,
    build_schema,
)
from hirestream.sources.dataset import read_tables
from hirestream.sources.events import encode_candidate_message
from hirestream.sources.outbox import Outbox
from hirestream.sources.profiles import parse_profiles
from hirestream.sources.store import CANDIDATE_TOPIC, Store
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_VALIDATED_SCHEMA = build_schema(PROFILE_RESPONSE, CANDIDATE)
# Unique key columns by rejection reason. If several reasons apply, the alphabetically last is reported.
_STORED_KEYS = {"stored_id": "id", "stored_email": "email"}
_DECIDED_KEYS = {"earlier_response": "id"}


def _unpivot_keys(
    df: DataFrame, key_columns: Mapping[str, str], *id_columns: str
) -> DataFrame:
    """Unpivot ``key_columns`` to one row per non-null ``value``, labeled with its conflict ``reason``."""
    keys = df.select(
        *id_columns,
        *(col(column).alias(reason) for reason, column in key_columns.items())
    )
    return keys.unpivot(list(id_columns), None, "reason", "value").dropna(
        subset="value"
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the earliest response per id, drop rejected ones, then keep the earliest per email."""
    per_id = responses.groupBy("id").agg(
        F.min(struct("response_id", "email", "reason")).alias("first")
    )
    # Null emails never conflict, so each one gets its own group.
    null_email_key = when(col("email").isNull(), col("response_id"))
    per_email = accepted(per_id.select("first.*")).groupBy("email", null_email_key)
    return per_email.agg(F.min("response_id").alias("response_id")).select(
        "response_id"
    )


def _find_conflicts(
    incoming: DataFrame, candidates: DataFrame, processed_ids: DataFrame | None
) -> DataFrame:
    """Return conflicting response ids with the reason in ``clash``. Scans candidates once for ids and emails."""
    existing_keys = _unpivot_keys(candidates, _STORED_KEYS)
    key_columns = _STORED_KEYS
    if processed_ids is not None:
        existing_keys = existing_keys.union(_unpivot_keys(processed_ids, _DECIDED_KEYS))
        key_columns = key_columns | _DECIDED_KEYS
    conflicts = lookup_join(
        _unpivot_keys(incoming, key_columns, *incoming.columns),
        existing_keys,
        ["reason", "value"],
        "left_semi",
    )
    flagged = materialize(
        union_by_name([incoming, conflicts])
        .groupBy(incoming.columns)
        .agg(F.max("reason").alias("reason"))
    )
    rejected = flagged.join(
        _deduplicate_responses(accepted(flagged) if processed_ids is None else flagged),
        "response_id",
        "left_anti",
    )
    return rejected.select(
        "response_id", coalesce("reason", lit("earlier_response")).alias("clash")
    )


def validate_profiles(
    responses: DataFrame, candidates: DataFrame, processed_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per response with its candidate columns and any rejection ``reason``.

    By default, a response rejected for an existing email leaves its id available to a later response.
    If ``processed_ids`` is given, those ids are rejected and each id's first valid response is final.
    The raw ``body`` is kept only for responses that could not be parsed.
    """
    column_updates = {
        "id": ascii_lower("id"),
        "reason": coalesce("reason", candidate_rejection_reason()),
    }
    profiles = materialize(
        keep_raw_if_rejected(parse_profiles(responses), "body").withColumns(
            column_updates
        )
    )
    conflicts = _find_conflicts(
        accepted(profiles).select("response_id", "id", "email"),
        candidates,
        processed_ids,
    )
    # Deduplication and the join are both keyed on response_id, so the wide rows are shuffled once.
    validated = top_per_key(profiles, ["response_id"], ["response_id"], 1).join(
        conflicts, "response_id", "left"
    )
    return validated.select(
        *_VALIDATED_SCHEMA.names, coalesce("reason", "clash").alias("reason")
    )


def profile_outbox(store: Store) -> Outbox:
    """Build the outbox whose journal of validated responses feeds the table, the topic and the quarantine."""
    topic = store.topic(CANDIDATE_TOPIC)
    quarantine = store.quarantine("profiles", _VALIDATED_SCHEMA)
    return Outbox(
        store.table("profile_journal", build_schema(_VALIDATED_SCHEMA, reason=STRING)),
        table=lambda df, batch_id: store.candidates.append(accepted(df), batch_id),
        topic=lambda df, batch_id: topic.publish(
            accepted(df).select(encode_candidate_message()), batch_id
        ),
        quarantine=lambda df, batch_id: quarantine.append(
            filter_rejected(df), batch_id
        ),
    )


def admit_profiles(responses: DataFrame, store: Store) -> DataFrame:
    """Store and publish the valid profiles from new responses, and quarantine the rest.

    Returns the validation results for all responses processed so far.
    """
    outbox = profile_outbox(store)
    outbox.send_undecided(
        responses,
        "response_id",
        lambda pending: validate_profiles(pending, store.candidates.read()),
    )
    return outbox.journal.read()


def ingest_profile_stream(
    responses: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Ingest a stream of responses in micro-batches. On a conflict, the earlier batch takes precedence.

    The outcome of each id's first valid response is final, so the candidates from an ordered stream
    do not depend on its batch boundaries.
    """

    def validate_batch(pending: DataFrame) -> DataFrame:
        rejected = store.quarantine("profiles", _VALIDATED_SCHEMA).read()
        processed_ids = rejected.where(
            col("reason").isin("stored_email", "earlier_response")
        ).select("id")
        return validate_profiles(
            pending, store.candidates.read(), processed_ids.distinct()
        )

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        profile_outbox(store).send_undecided(batch_df, "response_id", validate_batch)

    return run_stream("profiles", responses, process_batch, store, options)


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count responses by UTC fetch date and outcome, which is "admitted" or the rejection reason."""
    outcome = coalesce("reason", lit("admitted")).alias("outcome")
    groups = validated.groupBy(utc_date("fetched_at").alias("fetched_on"), outcome)
    count = col("response_count")
    daily_percent = percent(count, F.sum(count).over(Window.partitionBy("fetched_on")))
    return groups.agg(F.count("*").alias("response_count")).withColumn(
        "percent", daily_percent
    )


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses into a copy of the candidate table and return the accepted profiles."""
    responses, candidates = read_tables(
        spark, data_dir, "profile_responses", "candidates"
    )
    store = Store.scratch(spark)
    store.candidates.append(candidates)
    accepted_profiles = accepted(admit_profiles(responses, store))
    return accepted_profiles.select("id", "response_id", *CANDIDATE_DETAILS.names)


def profile_intake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingestion and return daily counts of accepted responses and of rejections by reason."""
    return count_outcomes(
        validate_profiles(
            *read_tables(spark, data_dir, "profile_responses", "candidates")
        )
    )
