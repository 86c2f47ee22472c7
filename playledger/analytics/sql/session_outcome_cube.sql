SELECT grouping(month, channel_group, status_code)::INTEGER AS grouping_level, month, channel_group, status_code,
    count(play_session_id) AS session_count, count(DISTINCT user_id) AS players,
    avg(play_seconds) AS mean_duration, avg(total_score) AS mean_score
FROM sessions GROUP BY CUBE (month, channel_group, status_code) HAVING count(*) > 0
