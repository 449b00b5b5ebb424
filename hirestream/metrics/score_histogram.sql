SELECT group_value AS score_range, application_count, msg_time AS updated_at
FROM current_metrics
WHERE topic = 'applications_per_score_range' AND group_value IS NOT NULL
