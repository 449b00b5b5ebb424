WITH totals AS (
    SELECT refresh_id, session_id, refreshed_at,
        (SELECT count(*) FROM applications WHERE coalesce(submitted_at, '-infinity') <= refreshed_at)
            AS total_applications,
        (SELECT count(*) FROM candidates WHERE coalesce(registered_at, '-infinity') <= refreshed_at)
            AS total_candidates,
        (SELECT count(*) FROM positions) AS total_positions
    FROM dashboard_refreshes
)
SELECT *,
    coalesce(total_applications - lag(total_applications) OVER session, 0) AS applications_delta,
    coalesce(total_candidates - lag(total_candidates) OVER session, 0) AS candidates_delta,
    coalesce(total_positions - lag(total_positions) OVER session, 0) AS positions_delta
FROM totals
WINDOW session AS (PARTITION BY session_id ORDER BY refreshed_at, refresh_id)
