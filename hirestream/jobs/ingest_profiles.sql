WITH first_per_id AS (
    SELECT * FROM valid_profiles p
    WHERE NOT EXISTS (FROM candidates c WHERE c.id = p.id)
        AND NOT EXISTS (FROM candidates c WHERE c.email = p.email)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY id)
)
SELECT * FROM first_per_id
QUALIFY email IS NULL OR response_id = min(response_id) OVER (PARTITION BY email)
