"""Schema definitions for every table, message and JSON payload."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the given nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema``, or return the full schema if no names are given."""
    return StructType([schema[name] for name in names]) if names else schema


# Stored tables.
POSITION = build_schema(id=LONG, name=STRING)
CANDIDATE_DETAILS = build_schema(
    full_name=STRING,
    gender=STRING,
    age=INT,
    email=STRING,
    phone=STRING,
    city=STRING,
    country=STRING,
    nationality=STRING,
    picture_url=STRING,
    registered_at=TIMESTAMP,
)
CANDIDATE = build_schema(build_schema(id=STRING), CANDIDATE_DETAILS)
APPLICATION_DETAILS = build_schema(
    candidate_id=STRING,
    position_id=LONG,
    status=STRING,
    score=INT,
    experience_years=INT,
    submitted_at=TIMESTAMP,
)
APPLICATION = build_schema(build_schema(id=LONG), APPLICATION_DETAILS)

# Input records (at-least-once delivery) and the dashboard refresh log.
PROFILE_RESPONSE = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
CANDIDATE_LOAD = build_schema(
    build_schema(load_id=LONG, loaded_at=TIMESTAMP), CANDIDATE
)
APPLICATION_REQUEST = build_schema(
    request_id=LONG,
    candidate_id=STRING,
    position_id=LONG,
    experience_years=INT,
    score_noise=INT,
    submitted_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
DELETE_REQUEST = build_schema(
    delete_id=LONG, requested_at=TIMESTAMP, candidate_id=STRING, position_id=LONG
)
DASHBOARD_REFRESH = build_schema(
    refresh_id=LONG, session_id=LONG, refreshed_at=TIMESTAMP, interval_seconds=INT
)

# Message envelope for all topics. A topic or key column missing from an archive is read as null.
MESSAGE = build_schema(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    msg_key=STRING,
    msg_value=BINARY,
)
MESSAGE_OFFSET_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_ORDER_COLUMNS = ("msg_time", *MESSAGE_OFFSET_COLUMNS)

# JSON payloads. In an application event, ``id`` is the candidate's id.
APPLICATION_EVENT = build_schema(
    build_schema(
        id=STRING,
        candidate_id=STRING,
        position_id=INT,
        position_name=STRING,
        status=STRING,
        score=INT,
        experience_years=INT,
        submitted_at=TIMESTAMP,
    ),
    CANDIDATE_DETAILS,
)
METRIC_PAYLOAD = build_schema(
    position_id=INT,
    position_name=STRING,
    score_range=INT,
    experience_years_range=INT,
    application_count=LONG,
    total_score=DOUBLE,
    total_experience_years=DOUBLE,
    average_age=DOUBLE,
)

# Expected schema of each result in the body of a profile response.
PROFILE = build_schema(
    login=build_schema(uuid=STRING),
    name=build_schema(first=STRING, last=STRING),
    gender=STRING,
    dob=build_schema(age=INT),
    email=STRING,
    phone=STRING,
    location=build_schema(city=STRING, country=STRING),
    nat=STRING,
    picture=build_schema(large=STRING),
    registered=build_schema(date=TIMESTAMP),
)
