SELECT play_session_id, user_id, start_datetime, end_datetime, channel_code, status_code, total_score, duration_seconds
FROM sessions
