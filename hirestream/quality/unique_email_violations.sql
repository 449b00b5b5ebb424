WITH pooled AS (
    SELECT lower(id) AS id, email, load_id FROM candidate_loads
    UNION ALL
    SELECT lower(id), email, NULL FROM candidates
)
SELECT email, count(DISTINCT id) AS candidate_count, count(DISTINCT load_id) AS load_count,
    min(id) FILTER (load_id IS NULL) AS stored_id
FROM pooled
WHERE id IS NOT NULL AND email IS NOT NULL
GROUP BY email
HAVING candidate_count > 1
