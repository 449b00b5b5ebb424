SELECT group_value AS position_id, position_name,
    total_score, total_experience_years, application_count, average_age
FROM application_metrics
WHERE topic = 'applications_per_position'
