SELECT 'applications_per_position' AS topic, position_id AS group_value, position_name,
    count(id) AS application_count, avg(score) AS total_score,
    avg(experience_years) AS total_experience_years, avg(age) AS average_age
FROM application_events GROUP BY 2, 3
UNION ALL
SELECT 'applications_per_score_range', (30 + 10 * trunc((score::DOUBLE - 30) / 10))::INTEGER, NULL,
    count(id), NULL, NULL, NULL
FROM application_events GROUP BY 2
UNION ALL
SELECT 'applications_per_experience_years', (2 * trunc(experience_years / 2))::INTEGER, NULL,
    count(id), NULL, NULL, NULL
FROM application_events GROUP BY 2
