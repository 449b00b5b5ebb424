SELECT * FROM applications a
WHERE NOT EXISTS (
    FROM delete_requests d JOIN candidates c ON c.id = d.candidate_id WHERE c.id = a.candidate_id
)
