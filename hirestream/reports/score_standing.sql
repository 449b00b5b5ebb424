SELECT id AS application_id, position_id, score,
    rank() OVER (rivals ORDER BY score DESC) AS score_rank,
    100 * (rank() OVER (rivals ORDER BY score) - 1) / count(*) OVER rivals AS percent_below,
    avg(score) OVER rivals AS position_avg_score
FROM applications
WHERE position_id IS NOT NULL AND score IS NOT NULL
WINDOW rivals AS (PARTITION BY position_id)
