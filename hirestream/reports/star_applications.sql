SELECT a.id AS application_id, candidate_id, position_id, p.name AS position_name,
    status, score, experience_years, submitted_at, c.* EXCLUDE (id)
FROM applications a
LEFT JOIN candidates c ON c.id = candidate_id
LEFT JOIN positions p ON p.id = position_id
