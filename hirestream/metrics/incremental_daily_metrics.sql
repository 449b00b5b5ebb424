SELECT timezone('UTC', submitted_at)::DATE AS submitted_on, position_id,
    count(*) AS application_count, count(score) AS scored_count,
    avg(score) AS avg_score, avg(experience_years) AS avg_experience_years, max(id) AS last_id
FROM applications
GROUP BY ALL
