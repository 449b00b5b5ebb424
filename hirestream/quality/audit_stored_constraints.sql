WITH limits (table_name, column_name, most) AS (
    VALUES ('positions', 'name', 100), ('applications', 'status', 20),
        ('candidates', 'full_name', 100), ('candidates', 'gender', 10), ('candidates', 'email', 100),
        ('candidates', 'phone', 50), ('candidates', 'city', 100), ('candidates', 'country', 100),
        ('candidates', 'nationality', 10)
), texts AS (
    SELECT 'name' AS column_name, name AS text FROM positions
    UNION ALL
    SELECT 'status', status FROM applications
    UNION ALL
    SELECT name, value FROM (UNPIVOT candidates ON full_name, gender, email, phone, city, country, nationality)
)
SELECT table_name, column_name, 'length' AS rule, count(text) AS checked_count,
    count(*) FILTER (length(text) > most) AS violation_count, max(length(text))::INTEGER AS longest
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY ALL
UNION ALL
SELECT 'positions', 'id', 'primary_key', count(*), count(*) FILTER (id IS NULL OR uses > 1), NULL
FROM (SELECT id, count(*) OVER (PARTITION BY id) AS uses FROM positions)
UNION ALL
SELECT 'applications', 'id', 'primary_key', count(*), count(*) FILTER (id IS NULL OR uses > 1), NULL
FROM (SELECT id, count(*) OVER (PARTITION BY id) AS uses FROM applications)
UNION ALL
SELECT 'candidates', 'id', 'primary_key', count(*), count(*) FILTER (
    id IS NULL OR uses > 1 OR NOT regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
), NULL
FROM (SELECT id, count(*) OVER (PARTITION BY lower(id)) AS uses FROM candidates)
UNION ALL
SELECT 'positions', 'name', 'unique', count(name), count(name) FILTER (uses > 1), NULL
FROM (SELECT name, count(*) OVER (PARTITION BY name) AS uses FROM positions)
UNION ALL
SELECT 'candidates', 'email', 'unique', count(email), count(email) FILTER (uses > 1), NULL
FROM (SELECT email, count(*) OVER (PARTITION BY email) AS uses FROM candidates)
UNION ALL
SELECT 'applications', 'candidate_id', 'foreign_key', count(candidate_id), count(candidate_id) - count(known), NULL
FROM applications LEFT JOIN (SELECT DISTINCT id AS known FROM candidates) ON candidate_id = known
UNION ALL
SELECT 'applications', 'position_id', 'foreign_key', count(position_id), count(position_id) - count(known), NULL
FROM applications LEFT JOIN (SELECT DISTINCT id AS known FROM positions) ON position_id = known
