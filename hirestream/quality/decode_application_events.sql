SELECT * EXCLUDE (msg_time, msg_key, msg_value) FROM application_events
