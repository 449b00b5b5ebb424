WITH offers AS (
    SELECT *, CASE WHEN is_uuid THEN min(load_id) OVER (PARTITION BY id) END AS first_load_id
    FROM checked_loads
)
SELECT load_id, offered_id AS id,
    CASE
        WHEN offered_id IS NULL THEN 'missing'
        WHEN NOT is_uuid THEN 'malformed'
        WHEN c.id IS NOT NULL THEN 'stored'
        WHEN first_load_id < load_id THEN 'repeated'
    END AS problem,
    first_load_id
FROM offers LEFT JOIN candidates c ON c.id = offers.id
WHERE problem IS NOT NULL
