WITH numbered AS (
    SELECT *,
        (SELECT coalesce(max(id), 0) FROM applications) + row_number() OVER (ORDER BY received_at, request_id)
            AS application_id
    FROM (SELECT DISTINCT * FROM application_requests)
)
SELECT request_id, application_id, candidate_id, position_id, p.name AS position_name, 'submitted' AS status,
    least(100, greatest(30, 8 * experience_years::BIGINT + score_noise + if(age BETWEEN 25 AND 35, 10, 0)))
        ::INTEGER AS score,
    experience_years, coalesce(submitted_at, received_at) AS submitted_at
FROM numbered
JOIN candidates c ON c.id = candidate_id
JOIN positions p ON p.id = position_id
WHERE age IS NOT NULL AND experience_years IS NOT NULL AND score_noise IS NOT NULL
