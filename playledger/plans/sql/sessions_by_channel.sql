SELECT channel_group, count(play_session_id) AS session_count FROM sessions GROUP BY ALL
