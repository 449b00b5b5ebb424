SELECT * REPLACE (if(detached, NULL, position_id) AS position_id)
FROM (
    SELECT *,
        EXISTS (FROM delete_requests d JOIN positions p ON p.id = d.position_id WHERE p.id = a.position_id)
            AS detached
    FROM applications a
)
