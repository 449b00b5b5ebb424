"""Flatten nested profile service responses into candidate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, when

from hirestream.functions.constraints import first_reason
from hirestream.operators.decoding import decode_json, with_json_array
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.schemas import CANDIDATE, PROFILE, PROFILE_RESPONSE
from hirestream.sources.dataset import read_table

# Maps profile fields to candidate columns where the names differ.
_CANDIDATE_COLUMNS = {
    "login_uuid": "id",
    "dob_age": "age",
    "location_city": "city",
    "location_country": "country",
    "nat": "nationality",
    "picture_large": "picture_url",
    "registered_date": "registered_at",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract each response's first result into the JSON string column ``profile``.

    ``result_count`` is the number of results. ``reason`` is null if the first result is a profile,
    even an incomplete one, and otherwise holds the rejection reason.
    """
    reason = first_reason(
        http_error=~col("http_status").eqNullSafe(200),
        unreadable=col("results").isNull(),
        no_results=col("results.size").isNull(),
        empty_results=col("results.first").isNull(),
    )
    new_columns = {
        "profile": col("results.first"),
        "result_count": col("results.size"),
        "reason": reason,
    }
    return (
        with_json_array(responses, "body", "results", "results")
        .withColumns(new_columns)
        .drop("results")
    )


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Apply ``parse_responses`` and replace the profile JSON with candidate columns."""
    name_columns = ("name_first", "name_last")
    return (
        decode_json(parse_responses(responses), "profile", PROFILE)
        .withColumnsRenamed(_CANDIDATE_COLUMNS)
        .withColumn(
            "full_name",
            when(coalesce(*name_columns).isNotNull(), concat_ws(" ", *name_columns)),
        )
        .select(*PROFILE_RESPONSE.names, *CANDIDATE.names, "result_count", "reason")
    )


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every received profile as candidate columns, without cleaning or constraint checks."""
    profiles = parse_profiles(read_table(spark, data_dir, "profile_responses"))
    return (
        accepted(profiles)
        .select("response_id", *CANDIDATE.names, "result_count")
        .distinct()
    )


def rejected_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that contain no profile, with the rejection reason, so they can be retried."""
    parsed_df = parse_responses(read_table(spark, data_dir, "profile_responses"))
    return (
        filter_rejected(parsed_df)
        .select("response_id", "fetched_at", "http_status", "reason")
        .distinct()
    )
