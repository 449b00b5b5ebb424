-- Every candidate message with its 11 declared fields.
SELECT msg_partition, msg_offset, msg_time,
    max(as_text) FILTER (key = 'id') AS id,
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
FROM candidate_messages
LEFT JOIN (SELECT * FROM payload_fields WHERE source = 'candidate') USING (msg_partition, msg_offset)
GROUP BY ALL
