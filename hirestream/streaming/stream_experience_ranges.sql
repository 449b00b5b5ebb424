SELECT group_value AS experience_years_range, application_count
FROM application_metrics
WHERE topic = 'applications_per_experience_years'
