SELECT CASE topic
        WHEN 'applications_per_position' THEN 'position'
        WHEN 'applications_per_score_range' THEN 'score'
        ELSE 'experience' END AS panel,
    group_value, position_name AS label, application_count AS amount,
    total_score, total_experience_years, average_age,
    CASE WHEN panel = 'experience'
        THEN 100 * amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY topic), 0) END AS "percent"
FROM current_metrics
WHERE topic = 'applications_per_position' OR group_value IS NOT NULL
UNION ALL BY NAME
SELECT 'overview' AS panel, 'applications' AS label, count(*) AS amount FROM applications
UNION ALL BY NAME
SELECT 'overview' AS panel, 'candidates' AS label, count(*) AS amount FROM candidates
UNION ALL BY NAME
SELECT 'overview' AS panel, 'positions' AS label, count(*) AS amount FROM positions
