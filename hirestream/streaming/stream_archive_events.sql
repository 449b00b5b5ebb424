SELECT msg_partition, msg_offset,
    timezone('UTC', coalesce(e.submitted_at, msg_time))::DATE AS event_date,
    coalesce(e.candidate_id, id) AS candidate_id,
    coalesce(e.submitted_at, msg_time) AS submitted_at,
    position_id, position_name, status, score, experience_years, age
FROM application_events e
WHERE coalesce(e.candidate_id, id) IS NOT NULL
