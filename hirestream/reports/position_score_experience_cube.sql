WITH ranged AS (
    SELECT *, (30 + 10 * trunc((score::DOUBLE - 30) / 10))::INTEGER AS score_range,
        (2 * trunc(experience_years / 2))::INTEGER AS experience_years_range
    FROM applications
)
SELECT grouping(position_id, score_range, experience_years_range)::INTEGER AS rolled_up,
    position_id, score_range, experience_years_range,
    count(*) AS application_count, count(DISTINCT candidate_id) AS applicant_count, avg(score) AS avg_score
FROM ranged
GROUP BY CUBE (position_id, score_range, experience_years_range)
HAVING count(*) > 0
