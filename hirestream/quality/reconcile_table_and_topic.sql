WITH both_sides AS (
    SELECT candidate_id, position_id, score, experience_years, true AS is_stored FROM applications
    UNION ALL
    SELECT id, position_id, score, experience_years, false FROM application_events
)
SELECT candidate_id, position_id, score, experience_years,
    count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS published_count,
    CASE
        WHEN stored_count > published_count THEN 'unpublished'
        WHEN stored_count = 0 THEN 'not_stored'
        ELSE 'overpublished'
    END AS finding
FROM both_sides
WHERE candidate_id IS NOT NULL
GROUP BY candidate_id, position_id, score, experience_years
HAVING stored_count <> published_count
