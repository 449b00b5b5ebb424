WITH scored AS (
    SELECT age BETWEEN 25 AND 35 AS bonus_eligible,
        8 * experience_years::BIGINT + score_noise AS points,
        least(100, greatest(30, points + if(bonus_eligible, 10, 0))) AS with_bonus,
        least(100, greatest(30, points)) AS without_bonus
    FROM (SELECT DISTINCT * FROM application_requests) JOIN candidates ON id = candidate_id
    WHERE age IS NOT NULL AND points IS NOT NULL
)
SELECT bonus_eligible,
    (with_bonus // 10 * 10)::INTEGER AS range_with_bonus,
    (without_bonus // 10 * 10)::INTEGER AS range_without_bonus,
    count(*) AS request_count, avg(with_bonus - without_bonus) AS avg_gain
FROM scored
GROUP BY ALL
