WITH scored AS (
    SELECT country,
        8 * experience_years::BIGINT + score_noise + 10 * (age BETWEEN 25 AND 35)::INTEGER AS points
    FROM (SELECT DISTINCT * FROM application_requests)
    JOIN candidates c ON c.id = candidate_id
    JOIN positions p ON p.id = position_id
)
SELECT country, count(*) AS request_count, count(points) AS scored_count,
    avg(least(100, greatest(30, points))) FILTER (points IS NOT NULL) AS avg_score
FROM scored
GROUP BY country
