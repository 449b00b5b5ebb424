-- Each event meets the watermark that the earlier offsets of its partition have set.
WITH events AS (
    SELECT coalesce(submitted_at, msg_time) AS event_time,
        least(event_time, msg_time) - INTERVAL 1 MINUTE AS mark, msg_partition, msg_offset
    FROM application_events
    WHERE id IS NOT NULL AND event_time <= msg_time + INTERVAL 24 HOUR
), in_time AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start
    FROM events
    QUALIFY event_time >= max(mark) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT minute_start, count(*) AS application_count
FROM in_time
WHERE minute_start + INTERVAL 1 MINUTE <= (SELECT max(mark) FROM events)
GROUP BY minute_start
