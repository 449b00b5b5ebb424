SELECT request_id,
    (SELECT coalesce(max(id), 0) FROM applications) + row_number() OVER (ORDER BY received_at, request_id)
        AS application_id,
    coalesce(r.submitted_at, received_at) AS submitted_at,
    r.submitted_at IS NULL AS time_defaulted
FROM (SELECT DISTINCT * FROM application_requests) r
