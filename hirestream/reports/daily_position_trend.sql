WITH used AS (
    SELECT position_id, timezone('UTC', submitted_at)::DATE AS submitted_on
    FROM applications
    WHERE submitted_at IS NOT NULL AND position_id IN (SELECT id FROM positions)
)
SELECT p.id AS position_id, report_date,
    count(*) FILTER (submitted_on = report_date) AS application_count,
    application_count - count(*) FILTER (submitted_on = report_date - 1) AS day_change,
    count(*) FILTER (submitted_on >= report_date - 6) AS week_count,
    count(submitted_on) AS running_count
FROM (SELECT id, unnest((SELECT list(DISTINCT submitted_on) FROM used)) AS report_date FROM positions) p
LEFT JOIN used ON used.position_id = p.id AND submitted_on <= report_date
GROUP BY p.id, report_date
