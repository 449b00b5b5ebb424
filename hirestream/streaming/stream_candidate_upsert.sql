SELECT * EXCLUDE (msg_partition, msg_offset, msg_time), msg_time AS updated_at
FROM candidate_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
