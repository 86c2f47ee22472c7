WITH play AS (
    SELECT user_id, count(*) AS games, count(DISTINCT day) AS days, min(start_datetime) AS first_start,
        max(start_datetime) AS last_start, max(total_score) AS best_score, sum(play_seconds) AS seconds
    FROM sessions GROUP BY ALL
), main AS (
    SELECT DISTINCT ON (user_id) user_id, channel_group AS main_channel_group FROM sessions
    GROUP BY user_id, channel_group ORDER BY count(*) DESC, channel_group
), accounts AS (
    SELECT user_id, count(DISTINCT user_registration_id) AS owned, fsum(revenue) FILTER (revenue_year = 2024) AS paid
    FROM owners LEFT JOIN earnings USING (user_registration_id) GROUP BY ALL
)
SELECT user_id, coalesce(games, 0) AS sessions, coalesce(days, 0) AS active_days, first_start, last_start, best_score,
    coalesce(seconds, 0) AS play_seconds, main_channel_group, coalesce(owned, 0) AS registrations,
    coalesce(paid, 0) AS revenue
FROM user_ids LEFT JOIN play USING (user_id) LEFT JOIN main USING (user_id) LEFT JOIN accounts USING (user_id)
