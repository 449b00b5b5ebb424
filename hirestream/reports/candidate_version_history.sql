WITH changes AS (
    SELECT *,
        to_json(struct_pack(
            full_name, gender, age, email, phone, city, country, nationality, picture_url, registered_at
        ))::VARCHAR AS details
    FROM candidate_events
    WHERE id IS NOT NULL
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset)
)
SELECT id, row_number() OVER history::INTEGER AS version_no,
    msg_time AS valid_from, lead(msg_time) OVER history AS valid_to,
    * EXCLUDE (id, msg_partition, msg_offset, msg_time, details)
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset)
