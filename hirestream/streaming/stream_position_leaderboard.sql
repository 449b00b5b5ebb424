SELECT position_id,
    row_number() OVER (PARTITION BY position_id ORDER BY max(score) DESC, id)::INTEGER AS place,
    id AS candidate_id, max(score) AS best_score
FROM application_events
WHERE id IS NOT NULL AND position_id IS NOT NULL AND score IS NOT NULL
GROUP BY position_id, id
QUALIFY place <= 10
