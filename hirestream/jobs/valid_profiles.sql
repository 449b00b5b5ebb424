-- The profiles that an empty candidate table would take.
SELECT lower(id) AS id, * EXCLUDE (id, fetched_at, http_status, result_count, reason)
FROM response_profiles
WHERE reason IS NULL
    AND regexp_full_match(lower(id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND greatest(0, length(full_name), length(email), length(city), length(country)) <= 100
    AND greatest(0, length(phone)) <= 50
    AND greatest(0, length(gender), length(nationality)) <= 10
