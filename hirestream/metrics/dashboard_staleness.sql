WITH sent AS (
    SELECT topic, msg_time FROM metric_updates WHERE topic = 'applications_per_position' OR group_value IS NOT NULL
)
SELECT refresh_id, session_id, refreshed_at,
    (epoch_us(refreshed_at) - epoch_us(p.msg_time)) // 1000 AS position_age_ms,
    (epoch_us(refreshed_at) - epoch_us(s.msg_time)) // 1000 AS score_age_ms,
    (epoch_us(refreshed_at) - epoch_us(e.msg_time)) // 1000 AS experience_age_ms
FROM dashboard_refreshes
ASOF LEFT JOIN (FROM sent WHERE topic = 'applications_per_position') p ON refreshed_at >= p.msg_time
ASOF LEFT JOIN (FROM sent WHERE topic = 'applications_per_score_range') s ON refreshed_at >= s.msg_time
ASOF LEFT JOIN (FROM sent WHERE topic = 'applications_per_experience_years') e ON refreshed_at >= e.msg_time
