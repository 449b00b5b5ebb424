-- Every distinct offered row with its id in lower case, and whether it is valid by itself.
SELECT DISTINCT * REPLACE (lower(l.id) AS id),
    l.id AS offered_id,
    coalesce(regexp_full_match(lower(l.id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), false) AS is_uuid,
    is_uuid
        AND greatest(0, length(full_name), length(email), length(city), length(country)) <= 100
        AND greatest(0, length(phone)) <= 50
        AND greatest(0, length(gender), length(nationality)) <= 10 AS is_valid
FROM candidate_loads l
