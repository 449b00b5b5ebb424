SELECT time_bucket(INTERVAL 1 HOUR, coalesce(submitted_at, msg_time)) AS hour_start, position_id,
    count(*) AS application_count, avg(score) AS avg_score
FROM application_events
WHERE id IS NOT NULL
GROUP BY ALL
