SELECT group_value AS experience_years_range, application_count,
    100 * application_count::DOUBLE / nullif(sum(application_count) OVER (), 0) AS "percent"
FROM current_metrics
WHERE topic = 'applications_per_experience_years' AND group_value IS NOT NULL
