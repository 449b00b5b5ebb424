WITH messages AS (
    SELECT 'candidate' AS source, msg_partition, msg_offset, msg_key FROM candidate_messages
    UNION ALL
    SELECT 'application', msg_partition, msg_offset, msg_key FROM application_messages
), marked AS (
    SELECT *,
        EXISTS (FROM delete_requests WHERE candidate_id = msg_key)
        OR EXISTS (
            FROM payload_fields f JOIN delete_requests ON candidate_id = as_text
            WHERE key IN ('id', 'candidate_id')
                AND f.source = m.source AND f.msg_partition = m.msg_partition AND f.msg_offset = m.msg_offset
        ) AS erased
    FROM messages m
)
SELECT source || '_messages' AS source_table, msg_partition,
    count(*) FILTER (erased) AS erased_count, count(*) FILTER (NOT erased) AS kept_count
FROM marked
GROUP BY ALL
