SELECT response_id, fetched_at, http_status, reason FROM response_profiles WHERE reason IS NOT NULL
