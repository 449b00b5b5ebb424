SELECT p.id AS position_id, p.name AS position_name,
    count(a.id) AS application_count,
    count(DISTINCT candidate_id) AS applicant_count,
    100 * count(a.id) / (SELECT nullif(count(*), 0) FROM applications) AS percent_of_all,
    quantile_cont(score::DOUBLE, 0.25) AS score_q1,
    quantile_cont(score::DOUBLE, 0.5) AS score_median,
    quantile_cont(score::DOUBLE, 0.75) AS score_q3
FROM positions p LEFT JOIN applications a ON a.position_id = p.id
GROUP BY p.id, p.name
