SELECT (SELECT count(*) FROM applications) AS total_applications,
    (SELECT count(*) FROM candidates) AS total_candidates,
    (SELECT count(*) FROM positions) AS total_positions
