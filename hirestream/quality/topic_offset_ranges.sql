WITH messages AS (
    SELECT 'metric_messages' AS source_table, * FROM metric_messages
    UNION ALL BY NAME
    SELECT 'application_messages' AS source_table, * FROM application_messages
    UNION ALL BY NAME
    SELECT 'candidate_messages' AS source_table, * FROM candidate_messages
)
SELECT source_table, topic, msg_partition,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS message_count,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    arg_min(msg_time, msg_offset) AS first_time, arg_max(msg_time, msg_offset) AS last_time
FROM messages
GROUP BY ALL
