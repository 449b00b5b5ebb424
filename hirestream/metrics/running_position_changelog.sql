SELECT DISTINCT batch_start, position_id, position_name,
    count(id) OVER so_far AS application_count,
    avg(score) OVER so_far AS total_score,
    avg(experience_years) OVER so_far AS total_experience_years,
    avg(age) OVER so_far AS average_age
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, msg_time) AS batch_start FROM application_events)
WINDOW so_far AS (PARTITION BY position_id, position_name ORDER BY batch_start)
