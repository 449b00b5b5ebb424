SELECT position_id, attribute_name, attribute_value, count(*) AS application_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY position_id, attribute_name) AS "percent",
    avg(score) AS avg_score
FROM (
    SELECT position_id, score,
        unnest(['gender', 'country', 'nationality']) AS attribute_name,
        unnest([gender, country, nationality]) AS attribute_value
    FROM applications JOIN candidates c ON c.id = candidate_id
)
GROUP BY position_id, attribute_name, attribute_value
