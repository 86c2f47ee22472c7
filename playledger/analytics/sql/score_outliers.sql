SELECT play_session_id, user_id, channel_group, status_code, total_score, q1::DOUBLE AS q1, q3::DOUBLE AS q3
FROM sessions JOIN (
    SELECT channel_group, status_code, quantile_cont(total_score::DECIMAL(30, 2), 0.25) AS q1,
        quantile_cont(total_score::DECIMAL(30, 2), 0.75) AS q3
    FROM sessions GROUP BY ALL
) limits USING (channel_group, status_code)
WHERE total_score NOT BETWEEN limits.q1 - 3 * (limits.q3 - limits.q1) AND limits.q3 + 3 * (limits.q3 - limits.q1)
