SELECT group_value AS score_range, application_count
FROM application_metrics
WHERE topic = 'applications_per_score_range'
