-- One row per readable message and top-level key, with the key's last value in each type.
-- One more row, with a null key, stands for the message itself.
WITH messages AS (
    SELECT 'application' AS source, msg_partition, msg_offset, msg_value FROM application_messages
    UNION ALL
    SELECT 'candidate', msg_partition, msg_offset, msg_value FROM candidate_messages
    UNION ALL
    SELECT 'metric ' || topic, msg_partition, msg_offset, msg_value FROM metric_messages
), documents AS MATERIALIZED (
    SELECT * EXCLUDE (msg_value), TRY_CAST(TRY(decode(msg_value)) AS JSON) AS document FROM messages
), objects AS (
    SELECT *, [NULL] || json_keys(document) AS keys, [NULL] || json_extract(document, '$.*') AS members
    FROM documents
    WHERE json_type(document) = 'OBJECT'
), entries AS (
    SELECT source, msg_partition, msg_offset,
        unnest(keys) AS key, unnest(members) AS member, generate_subscripts(keys, 1) AS nth
    FROM objects
)
SELECT source, msg_partition, msg_offset, key,
    json_type(member) AS kind,
    CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN member ->> '$' END AS as_text,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(as_text AS BIGINT) END AS as_long,
    TRY_CAST(as_long AS INTEGER) AS as_int,
    CASE WHEN kind <> 'VARCHAR' THEN TRY_CAST(as_text AS DOUBLE) END AS as_double,
    CASE
        WHEN as_long IS NOT NULL THEN TRY(to_timestamp(as_long))
        WHEN regexp_matches(as_text, '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST(as_text AS TIMESTAMPTZ)
        WHEN regexp_matches(as_text, '^\d{4}-\d\d-\d\d') THEN timezone('UTC', TRY_CAST(as_text AS TIMESTAMP))
    END AS as_time
FROM entries
QUALIFY nth = max(nth) OVER (PARTITION BY source, msg_partition, msg_offset, key)
