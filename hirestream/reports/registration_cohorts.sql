WITH waits AS (
    SELECT date_trunc('week', timezone('UTC', registered_at))::DATE AS cohort_week,
        (
            SELECT (epoch_us(min(submitted_at)) - epoch_us(registered_at)) / 3600e6 FROM applications
            WHERE candidate_id = c.id AND submitted_at >= registered_at
        ) AS wait_hours
    FROM candidates c
    WHERE registered_at IS NOT NULL
)
SELECT cohort_week, count(*) AS candidate_count, count(wait_hours) AS applied_count,
    count(*) FILTER (wait_hours <= 1) AS within_hour,
    count(*) FILTER (wait_hours <= 24) AS within_day,
    count(*) FILTER (wait_hours <= 168) AS within_week,
    100 * count(wait_hours) / count(*) AS applied_percent
FROM waits
GROUP BY cohort_week
