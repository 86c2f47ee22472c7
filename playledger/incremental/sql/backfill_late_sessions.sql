SELECT day, channel_group, count(play_session_id) AS session_count, count(DISTINCT user_id) AS players,
    (sum((play_session_id IS NOT NULL)::INTEGER) FILTER (received_at < '2025-01-01'))::BIGINT AS previous_count
FROM sessions WHERE day IS NOT NULL GROUP BY ALL
