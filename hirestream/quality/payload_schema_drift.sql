WITH declared_keys AS (
    SELECT unnest([
        'id', 'candidate_id', 'position_id', 'position_name', 'status', 'score', 'experience_years',
        'submitted_at', 'full_name', 'gender', 'age', 'email', 'phone', 'city', 'country', 'nationality',
        'picture_url', 'registered_at'
    ]) AS key, true AS listed
), sent AS (
    SELECT key, msg_time FROM payload_fields JOIN application_messages USING (msg_partition, msg_offset)
    WHERE source = 'application'
)
SELECT key AS field_name, listed IS NOT NULL AS declared, count(msg_time) AS present_count,
    (SELECT count(*) FROM sent WHERE key IS NULL) - count(msg_time) AS absent_count,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM sent FULL JOIN declared_keys USING (key)
WHERE key IS NOT NULL
GROUP BY key, listed
