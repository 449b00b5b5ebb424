WITH decided AS (
    SELECT position_id, lower(trim(status, ' ')) AS decision, lower(trim(gender, ' ')) AS gender, age
    FROM applications JOIN candidates c ON c.id = candidate_id
    WHERE decision IN ('accepted', 'rejected')
), members AS (
    SELECT position_id, decision, 'gender' AS attribute_name, gender AS attribute_value
    FROM decided WHERE gender <> ''
    UNION ALL
    SELECT position_id, decision, 'age_band', if(age < 25, 'under 25', if(age > 35, 'over 35', '25 to 35'))
    FROM decided WHERE age IS NOT NULL
), rates AS (
    SELECT position_id, attribute_name, attribute_value,
        count(*) AS decided_count, avg(if(decision = 'accepted', 100, 0)) AS accepted_percent
    FROM members
    GROUP BY ALL
)
SELECT *,
    accepted_percent / nullif(max(accepted_percent) OVER (PARTITION BY position_id, attribute_name), 0)
        AS impact_ratio
FROM rates
