WITH readable AS (
    SELECT msg_partition, msg_offset,
        bool_or(
            (key IN ('position_id', 'score', 'experience_years', 'age') AND kind <> 'NULL' AND as_int IS NULL)
            OR (key IN ('submitted_at', 'registered_at') AND kind = 'VARCHAR' AND as_time IS NULL)
        ) IS TRUE AS mistyped
    FROM payload_fields
    WHERE source = 'application'
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, msg_key,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN mistyped IS NULL THEN 'unreadable'
        ELSE 'mistyped'
    END AS reason,
    octet_length(msg_value)::INTEGER AS payload_bytes
FROM application_messages LEFT JOIN readable USING (msg_partition, msg_offset)
WHERE mistyped IS NOT FALSE
