SELECT a.id AS application_id, candidate_id AS msg_key,
    to_json(struct_pack(
        c.id, candidate_id, position_id, position_name := p.name, status, score, experience_years,
        submitted_at := strftime(timezone('UTC', submitted_at), '%Y-%m-%dT%H:%M:%S.%gZ'),
        full_name, gender, age, email, phone, city, country, nationality, picture_url,
        registered_at := strftime(timezone('UTC', registered_at), '%Y-%m-%dT%H:%M:%S.%gZ')
    ))::VARCHAR AS msg_value
FROM applications a
JOIN candidates c ON c.id = candidate_id
LEFT JOIN positions p ON p.id = position_id
