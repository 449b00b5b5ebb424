WITH dates AS (SELECT DISTINCT timezone('UTC', msg_time)::DATE AS snapshot_date FROM metric_updates)
SELECT snapshot_date, topic, group_value, position_name, application_count, msg_time AS updated_at
FROM dates
JOIN metric_updates ON timezone('UTC', msg_time)::DATE <= snapshot_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, topic, group_value, position_name
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
