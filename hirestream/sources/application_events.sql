-- Every application message with its 18 declared fields.
SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value,
    max(as_text) FILTER (key = 'id') AS id,
    max(as_text) FILTER (key = 'candidate_id') AS candidate_id,
    max(as_int) FILTER (key = 'position_id') AS position_id,
    max(as_text) FILTER (key = 'position_name') AS position_name,
    max(as_text) FILTER (key = 'status') AS status,
    max(as_int) FILTER (key = 'score') AS score,
    max(as_int) FILTER (key = 'experience_years') AS experience_years,
    max(as_time) FILTER (key = 'submitted_at') AS submitted_at,
    max(as_text) FILTER (key = 'full_name') AS full_name,
    max(as_text) FILTER (key = 'gender') AS gender,
    max(as_int) FILTER (key = 'age') AS age,
    max(as_text) FILTER (key = 'email') AS email,
    max(as_text) FILTER (key = 'phone') AS phone,
    max(as_text) FILTER (key = 'city') AS city,
    max(as_text) FILTER (key = 'country') AS country,
    max(as_text) FILTER (key = 'nationality') AS nationality,
    max(as_text) FILTER (key = 'picture_url') AS picture_url,
    max(as_time) FILTER (key = 'registered_at') AS registered_at
FROM application_messages
LEFT JOIN (SELECT * FROM payload_fields WHERE source = 'application') USING (msg_partition, msg_offset)
GROUP BY ALL
