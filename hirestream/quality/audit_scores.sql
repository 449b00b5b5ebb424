WITH based AS (
    SELECT a.id AS application_id, score, experience_years, age,
        8 * experience_years::BIGINT + 10 * (age BETWEEN 25 AND 35)::INTEGER AS base
    FROM applications a JOIN candidates c ON c.id = candidate_id
)
SELECT * EXCLUDE (base),
    least(100, greatest(30, base - 5))::INTEGER AS lowest_allowed,
    least(100, greatest(30, base + 5))::INTEGER AS highest_allowed
FROM based
WHERE base IS NOT NULL AND score NOT BETWEEN lowest_allowed AND highest_allowed
