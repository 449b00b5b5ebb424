WITH defaults AS (
    SELECT * FROM unnest([
        'Data Analyst', 'Frontend Developer', 'Backend Developer', 'DevOps Engineer', 'HR Executive',
        'Sales Associate', 'Project Manager', 'QA Engineer', 'UI/UX Designer'
    ]) WITH ORDINALITY AS listed(name, place)
)
SELECT id, name, false AS added FROM positions
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM positions) + row_number() OVER (ORDER BY place), name, true
FROM defaults ANTI JOIN positions USING (name)
