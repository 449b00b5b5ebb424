WITH gone_positions AS (SELECT id FROM positions SEMI JOIN delete_requests ON id = position_id),
gone_candidates AS (SELECT id FROM candidates SEMI JOIN delete_requests ON id = candidate_id),
phases AS (
    SELECT position_id, score, true AS is_before FROM applications
    UNION ALL
    SELECT if(position_id IN (FROM gone_positions), NULL, position_id), score, false
    FROM applications ANTI JOIN gone_candidates g ON g.id = candidate_id
)
SELECT position_id,
    coalesce(position_id IN (FROM gone_positions), false) AS position_deleted,
    count(*) FILTER (is_before) AS count_before,
    count(*) FILTER (NOT is_before) AS count_after,
    avg(score) FILTER (is_before) AS avg_score_before,
    avg(score) FILTER (NOT is_before) AS avg_score_after
FROM phases
GROUP BY position_id
