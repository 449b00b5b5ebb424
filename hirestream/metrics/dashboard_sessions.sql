WITH gaps AS (
    SELECT session_id, refreshed_at,
        (epoch_us(refreshed_at) - epoch_us(lag(refreshed_at) OVER session)) // 1000000 AS gap,
        lag(interval_seconds) OVER session AS expected
    FROM dashboard_refreshes
    WINDOW session AS (PARTITION BY session_id ORDER BY refreshed_at, refresh_id)
)
SELECT session_id, count(*) AS refresh_count, min(refreshed_at) AS first_at, max(refreshed_at) AS last_at,
    max(gap) AS longest_gap_seconds,
    sum(if(expected > 0 AND gap > expected, gap // expected - 1, 0))::BIGINT AS missed_refreshes
FROM gaps
GROUP BY session_id
