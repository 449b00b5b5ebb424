WITH ordered AS (
    SELECT position_id, p.name AS position_name, a.id AS application_id, candidate_id, full_name, email,
        score, experience_years,
        row_number() OVER (ORDER BY score DESC, experience_years DESC NULLS LAST, a.id) AS turn
    FROM applications a
    JOIN candidates c ON c.id = candidate_id
    JOIN positions p ON p.id = position_id
    WHERE score IS NOT NULL
), kept AS (
    SELECT * FROM ordered QUALIFY turn = min(turn) OVER (PARTITION BY position_id, candidate_id)
)
SELECT position_id, row_number() OVER (PARTITION BY position_id ORDER BY turn)::INTEGER AS place,
    * EXCLUDE (position_id, turn)
FROM kept
QUALIFY place <= 10
