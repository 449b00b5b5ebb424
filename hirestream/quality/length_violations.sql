SELECT DISTINCT load_id, column_name,
    CASE WHEN column_name = 'phone' THEN 50 WHEN column_name IN ('gender', 'nationality') THEN 10 ELSE 100 END
        AS max_length,
    length(content)::INTEGER AS actual_length
FROM candidate_loads
UNPIVOT (content FOR column_name IN (full_name, gender, email, phone, city, country, nationality))
WHERE actual_length > max_length
