SELECT id AS application_id, candidate_id, position_id,
    row_number() OVER attempts AS attempt,
    lag(id) OVER attempts AS previous_id,
    (epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER attempts) // 1000000 AS gap_seconds,
    score::BIGINT - lag(score) OVER attempts AS score_change
FROM applications
WHERE candidate_id IS NOT NULL AND position_id IS NOT NULL AND submitted_at IS NOT NULL
WINDOW attempts AS (PARTITION BY candidate_id, position_id ORDER BY submitted_at, id)
QUALIFY attempt > 1
