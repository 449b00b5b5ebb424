SELECT id AS msg_key,
    to_json(struct_pack(
        id, full_name, gender, age, email, phone, city, country, nationality, picture_url,
        registered_at := strftime(timezone('UTC', registered_at), '%Y-%m-%dT%H:%M:%S.%gZ')
    ))::VARCHAR AS msg_value
FROM candidates ANTI JOIN candidate_events USING (id)
