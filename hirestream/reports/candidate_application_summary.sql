WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY candidate_id ORDER BY submitted_at DESC NULLS LAST, id DESC) = 1
            AS is_latest
    FROM applications
)
SELECT c.id AS candidate_id, count(a.id) AS application_count, count(DISTINCT position_id) AS position_count,
    max(score) AS best_score, avg(score) AS avg_score, min(submitted_at) AS first_submitted_at,
    max(a.id) FILTER (is_latest) AS latest_application_id,
    max(position_id) FILTER (is_latest) AS latest_position_id,
    max(status) FILTER (is_latest) AS latest_status
FROM candidates c LEFT JOIN ranked a ON a.candidate_id = c.id
GROUP BY c.id
