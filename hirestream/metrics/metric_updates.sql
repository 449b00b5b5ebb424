-- Every usable message of the three metric topics.
WITH decoded AS (
    SELECT topic, m.msg_partition, m.msg_offset, msg_time,
        topic = 'applications_per_position' AS per_position,
        max(as_int) FILTER (key = CASE topic
            WHEN 'applications_per_position' THEN 'position_id'
            WHEN 'applications_per_score_range' THEN 'score_range'
            ELSE 'experience_years_range' END) AS group_value,
        max(as_text) FILTER (key = 'position_name') AS position_name,
        max(as_long) FILTER (key = 'application_count') AS application_count,
        max(as_double) FILTER (key = 'total_score') AS total_score,
        max(as_double) FILTER (key = 'total_experience_years') AS total_experience_years,
        max(as_double) FILTER (key = 'average_age') AS average_age
    FROM metric_messages m
    JOIN payload_fields f
        ON f.source = 'metric ' || topic AND f.msg_partition = m.msg_partition AND f.msg_offset = m.msg_offset
    WHERE topic IN (
        'applications_per_position', 'applications_per_score_range', 'applications_per_experience_years'
    )
    GROUP BY ALL
)
SELECT topic, msg_partition, msg_offset, msg_time, group_value,
    if(per_position, position_name, NULL) AS position_name,
    application_count,
    if(per_position, total_score, NULL) AS total_score,
    if(per_position, total_experience_years, NULL) AS total_experience_years,
    if(per_position, average_age, NULL) AS average_age
FROM decoded
WHERE application_count IS NOT NULL
