WITH metric_groups AS (
    SELECT 'applications_per_position' AS topic, 'position_id' AS key, position_id AS group_value,
        p.name AS position_name, count(candidate_id) AS application_count, avg(score) AS total_score,
        avg(experience_years) AS total_experience_years, avg(age) AS average_age
    FROM applications
    LEFT JOIN candidates c ON c.id = candidate_id
    LEFT JOIN positions p ON p.id = position_id
    GROUP BY 3, 4
    UNION ALL
    SELECT 'applications_per_score_range', 'score_range',
        (30 + 10 * trunc((score::DOUBLE - 30) / 10))::BIGINT, NULL, count(candidate_id), NULL, NULL, NULL
    FROM applications GROUP BY 3
    UNION ALL
    SELECT 'applications_per_experience_years', 'experience_years_range',
        (2 * trunc(experience_years / 2))::BIGINT, NULL, count(candidate_id), NULL, NULL, NULL
    FROM applications GROUP BY 3
)
SELECT * EXCLUDE (key),
    -- Merging into an empty object drops the null fields.
    json_merge_patch('{}', json_object(
        key, group_value, 'position_name', position_name, 'total_score', total_score,
        'total_experience_years', total_experience_years, 'application_count', application_count,
        'average_age', average_age
    ))::VARCHAR AS msg_value
FROM metric_groups
