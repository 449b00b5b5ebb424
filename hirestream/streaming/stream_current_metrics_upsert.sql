SELECT * EXCLUDE (msg_partition, msg_offset, msg_time), msg_time AS updated_at FROM current_metrics
