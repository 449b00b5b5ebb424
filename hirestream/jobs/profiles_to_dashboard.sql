WITH first_per_id AS (
    SELECT * FROM valid_profiles QUALIFY response_id = min(response_id) OVER (PARTITION BY id)
), admitted AS (
    SELECT CASE WHEN EXISTS (FROM positions) THEN age END AS applicant_age FROM first_per_id
    QUALIFY email IS NULL OR response_id = min(response_id) OVER (PARTITION BY email)
)
SELECT (SELECT count(DISTINCT response_id) FROM profile_responses) AS responses,
    (SELECT count(DISTINCT response_id) FROM profile_responses) - count(*) AS rejected_responses,
    count(*) AS total_candidates,
    count(applicant_age) AS total_applications,
    (SELECT count(*) FROM positions) AS total_positions,
    count(applicant_age) AS position_total,
    count(applicant_age) AS score_range_total,
    count(applicant_age) AS experience_total,
    avg(applicant_age) AS average_age
FROM admitted
