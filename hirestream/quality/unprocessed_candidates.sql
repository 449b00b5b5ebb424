SELECT * FROM (
    SELECT id AS candidate_id, min(msg_time) AS first_announced_at, count(*) AS message_count
    FROM candidate_events WHERE id IS NOT NULL GROUP BY id
) c
WHERE NOT EXISTS (FROM application_events a WHERE a.id = c.candidate_id AND a.msg_time >= first_announced_at)
