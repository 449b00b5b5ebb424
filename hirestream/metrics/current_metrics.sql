-- The latest message of each metric group.
SELECT * FROM metric_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY topic, group_value, position_name ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
