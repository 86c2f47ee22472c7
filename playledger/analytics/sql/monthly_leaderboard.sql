SELECT month, channel_group,
    (row_number() OVER (PARTITION BY month, channel_group ORDER BY total_score DESC, start_datetime, user_id))::INTEGER
        AS place,
    user_id, total_score AS best_score, start_datetime AS achieved_at
FROM (
    SELECT DISTINCT ON (month, channel_group, user_id) * FROM sessions
    WHERE status_code = 'FIN' AND user_id IS NOT NULL AND month IS NOT NULL AND total_score IS NOT NULL
    ORDER BY total_score DESC, start_datetime
) QUALIFY place <= 10
