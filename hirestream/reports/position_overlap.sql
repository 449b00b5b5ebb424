WITH applicants AS (
    SELECT *, count(*) OVER (PARTITION BY position_id) AS size
    FROM (SELECT DISTINCT candidate_id, position_id FROM applications WHERE candidate_id IS NOT NULL)
)
SELECT a.position_id AS position_a, b.position_id AS position_b, count(*) AS shared_count,
    a.size AS applicants_a, b.size AS applicants_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM applicants a JOIN applicants b ON a.candidate_id = b.candidate_id AND a.position_id < b.position_id
GROUP BY a.position_id, b.position_id, a.size, b.size
