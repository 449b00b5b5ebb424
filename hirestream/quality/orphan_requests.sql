SELECT DISTINCT request_id, candidate_id, position_id,
    candidate_id IS NOT NULL AND c.id IS NULL AS unknown_candidate,
    position_id IS NOT NULL AND p.id IS NULL AS unknown_position
FROM application_requests
LEFT JOIN candidates c ON c.id = candidate_id
LEFT JOIN positions p ON p.id = position_id
WHERE unknown_candidate OR unknown_position
