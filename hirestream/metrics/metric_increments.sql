SELECT topic, msg_partition, msg_offset, group_value, position_name, application_count,
    application_count - lag(application_count, 1, 0) OVER history AS count_change,
    coalesce(application_count < lag(application_count) OVER history, false) AS fell
FROM metric_updates
WINDOW history AS (
    PARTITION BY topic, group_value, position_name ORDER BY msg_time, msg_partition, msg_offset
)
