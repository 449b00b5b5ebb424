WITH first_per_id AS (
    SELECT * FROM valid_profiles p
    WHERE NOT EXISTS (FROM candidates c WHERE c.id = p.id)
        AND NOT EXISTS (FROM candidates c WHERE c.email = p.email)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY id)
), admitted AS (
    SELECT response_id FROM first_per_id
    QUALIFY email IS NULL OR response_id = min(response_id) OVER (PARTITION BY email)
), outcomes AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetched_on,
        CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN id IS NULL THEN 'missing_id'
            WHEN NOT regexp_full_match(lower(id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN 'malformed_id'
            WHEN response_id NOT IN (SELECT response_id FROM valid_profiles) THEN 'too_long'
            WHEN lower(id) IN (SELECT id FROM candidates) THEN 'stored_id'
            WHEN email IN (SELECT email FROM candidates) THEN 'stored_email'
            WHEN response_id IN (FROM admitted) THEN 'admitted'
            ELSE 'earlier_response'
        END AS outcome
    FROM response_profiles
)
SELECT fetched_on, outcome, count(*) AS response_count,
    100 * count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY fetched_on) AS percent
FROM outcomes
GROUP BY fetched_on, outcome
