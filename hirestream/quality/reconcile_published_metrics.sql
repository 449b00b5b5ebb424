SELECT coalesce(r.topic, p.topic) AS topic,
    coalesce(r.group_value, p.group_value) AS group_value,
    coalesce(r.position_name, p.position_name) AS position_name,
    r.application_count AS recomputed_count, r.total_score AS recomputed_score,
    r.total_experience_years AS recomputed_experience, r.average_age AS recomputed_age,
    p.application_count AS published_count, p.total_score AS published_score,
    p.total_experience_years AS published_experience, p.average_age AS published_age,
    CASE
        WHEN p.topic IS NULL THEN 'unpublished'
        WHEN r.topic IS NULL THEN 'no_events'
        WHEN recomputed_count = published_count
            AND abs(coalesce(recomputed_score, 1e99) - coalesce(published_score, 1e99)) <= 1e-6
            AND abs(coalesce(recomputed_experience, 1e99) - coalesce(published_experience, 1e99)) <= 1e-6
            AND abs(coalesce(recomputed_age, 1e99) - coalesce(published_age, 1e99)) <= 1e-6 THEN 'equal'
        ELSE 'differs'
    END AS finding
FROM application_metrics r
FULL JOIN current_metrics p ON r.topic = p.topic
    AND r.group_value IS NOT DISTINCT FROM p.group_value AND r.position_name IS NOT DISTINCT FROM p.position_name
