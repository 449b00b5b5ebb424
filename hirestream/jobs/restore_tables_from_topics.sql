WITH events AS (
    SELECT *, row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS nth
    FROM application_events
    WHERE id IS NOT NULL
), people AS (
    SELECT * FROM (SELECT 1 AS trust, * FROM candidate_events UNION ALL BY NAME SELECT 0 AS trust, * FROM events)
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY trust DESC, msg_time DESC, msg_partition DESC, msg_offset DESC)
), places AS (
    SELECT position_id, arg_max(position_name, nth) AS position_name FROM events GROUP BY position_id
)
SELECT e.msg_partition, e.msg_offset, row_number() OVER (ORDER BY e.nth) AS application_id, e.id AS candidate_id,
    e.position_id::BIGINT AS position_id, e.status, e.score, e.experience_years,
    coalesce(e.submitted_at, e.msg_time) AS submitted_at,
    places.position_name, people.full_name, people.age, people.email, people.phone, people.city
FROM (FROM events QUALIFY nth = min(nth) OVER (PARTITION BY msg_value)) e
JOIN people ON people.id = e.id
LEFT JOIN places ON places.position_id = e.position_id
