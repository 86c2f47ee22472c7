SELECT channel_code, count(*) AS row_count, max(play_session_id) AS max_session_id, min(start_datetime) AS first_start,
    max(end_datetime) AS last_end, max(total_score) AS max_score, max(duration_seconds) AS max_duration_seconds
FROM sessions GROUP BY ALL
