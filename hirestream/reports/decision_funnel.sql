SELECT position_id,
    count(*) FILTER (plain = 'submitted') AS submitted_count,
    count(*) FILTER (plain = 'accepted') AS accepted_count,
    count(*) FILTER (plain = 'rejected') AS rejected_count,
    count(*) FILTER (plain = 'withdrawn') AS withdrawn_count,
    count(*) FILTER (coalesce(plain, '') NOT IN ('submitted', 'accepted', 'rejected', 'withdrawn'))
        AS other_count,
    100 * accepted_count::DOUBLE / nullif(accepted_count + rejected_count, 0) AS accepted_percent
FROM (SELECT position_id, lower(trim(status, ' ')) AS plain FROM applications)
GROUP BY position_id
