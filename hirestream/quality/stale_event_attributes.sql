WITH compared AS (
    SELECT msg_partition, msg_offset,
        unnest(['full_name', 'gender', 'age', 'email', 'phone', 'city', 'country', 'nationality'])
            AS field_name,
        unnest([e.full_name, e.gender, e.age::VARCHAR, e.email, e.phone, e.city, e.country, e.nationality])
            AS sent_value,
        unnest([c.full_name, c.gender, c.age::VARCHAR, c.email, c.phone, c.city, c.country, c.nationality])
            AS stored_value
    FROM application_events e JOIN candidates c USING (id)
    UNION ALL
    SELECT msg_partition, msg_offset, 'position_name', position_name, p.name
    FROM application_events JOIN positions p ON p.id = position_id
)
SELECT * FROM compared WHERE sent_value IS DISTINCT FROM stored_value
