SELECT id AS position_id, name AS position_name,
    json_object('position_id', id, 'position_name', name)::VARCHAR AS position_json
FROM positions
