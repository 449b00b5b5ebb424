WITH listed AS (
    SELECT 'applications' AS table_name, timezone('UTC', submitted_at)::DATE AS submitted_on,
        to_json(a) AS cells
    FROM applications a
    UNION ALL
    SELECT 'candidates', NULL, to_json(c) FROM candidates c
    UNION ALL
    SELECT 'positions', NULL, to_json(p) FROM positions p
)
SELECT table_name, submitted_on, count(*) AS row_count,
    sum(len(json_keys(cells)) - list_count(cells ->> '$.*'))::BIGINT AS null_cells
FROM listed
GROUP BY ALL
