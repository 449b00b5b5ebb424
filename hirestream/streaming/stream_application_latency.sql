SELECT a.msg_partition, a.msg_offset, a.msg_key AS candidate_id,
    max(c.msg_time) AS announced_at, a.msg_time AS applied_at,
    min(epoch_us(a.msg_time) - epoch_us(c.msg_time)) // 1000 AS latency_ms
FROM application_messages a
JOIN candidate_messages c
    ON c.msg_key = a.msg_key AND a.msg_time BETWEEN c.msg_time AND c.msg_time + INTERVAL 3600 SECOND
GROUP BY ALL
