SELECT msg_partition, msg_offset,
    coalesce(submitted_at, msg_time) AS event_time,
    if(submitted_at IS NULL, 'message', 'payload') AS time_source,
    max(event_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(event_time)) // 1000 AS late_ms
FROM application_events
QUALIFY event_time + INTERVAL 60 SECOND < newest_before
