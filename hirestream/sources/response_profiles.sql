-- Every distinct response with the fields of its first result, or the reason why it has none.
WITH opened AS MATERIALIZED (
    SELECT DISTINCT response_id, fetched_at, http_status,
        TRY_CAST(body AS JSON) AS document, document -> '$.results[0]' AS profile
    FROM profile_responses
), named AS (
    SELECT *, profile ->> '$.name.first' AS first_name, profile ->> '$.name.last' AS last_name FROM opened
)
SELECT response_id, fetched_at, http_status,
    profile ->> '$.login.uuid' AS id,
    coalesce(first_name || ' ' || last_name, first_name, last_name) AS full_name,
    profile ->> '$.gender' AS gender,
    CASE WHEN json_type(profile, '$.dob.age') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(profile ->> '$.dob.age' AS INTEGER) END AS age,
    profile ->> '$.email' AS email,
    profile ->> '$.phone' AS phone,
    profile ->> '$.location.city' AS city,
    profile ->> '$.location.country' AS country,
    profile ->> '$.nat' AS nationality,
    profile ->> '$.picture.large' AS picture_url,
    TRY_CAST(profile ->> '$.registered.date' AS TIMESTAMPTZ) AS registered_at,
    json_array_length(document, '$.results')::INTEGER AS result_count,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
        WHEN json_type(profile) IS DISTINCT FROM 'OBJECT' THEN 'empty_results'
    END AS reason
FROM named
