SELECT position_id, position_name, count(*) AS application_count,
    avg(score) AS avg_score, avg(experience_years) AS avg_experience_years, avg(age) AS avg_age
FROM (SELECT DISTINCT ON (msg_value) * FROM application_events WHERE id IS NOT NULL)
GROUP BY ALL
