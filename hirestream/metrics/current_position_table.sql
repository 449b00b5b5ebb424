SELECT (row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) - 1)::INTEGER AS row_index,
    position_name, total_score, total_experience_years, application_count, average_age
FROM current_metrics
WHERE topic = 'applications_per_position'
