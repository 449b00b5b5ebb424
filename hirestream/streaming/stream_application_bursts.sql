WITH gaps AS (
    SELECT msg_key, msg_time,
        msg_time > lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) + INTERVAL 30 MINUTE AS starts
    FROM application_messages
    WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY msg_key ORDER BY msg_time) AS burst FROM gaps
)
SELECT msg_key AS candidate_id, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS message_count
FROM numbered
GROUP BY msg_key, burst
