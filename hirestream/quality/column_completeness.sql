-- The left join gives an empty table one row of nulls, so that its columns are still listed.
WITH cells AS (
    SELECT 'applications' AS table_name, (SELECT count(*) FROM applications) AS row_count, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN applications t ON true)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'candidates', (SELECT count(*) FROM candidates), *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN candidates t ON true)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'positions', (SELECT count(*) FROM positions), *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN positions t ON true)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, row_count, count(content) AS filled_count,
    count(*) FILTER (regexp_full_match(content, ' *')) AS blank_count,
    count(content) / nullif(row_count, 0) AS filled_share
FROM cells
GROUP BY table_name, column_name, row_count
