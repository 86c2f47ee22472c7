WITH firsts AS (
    SELECT DISTINCT ON (user_id) user_id, day, month, channel_group FROM sessions
    WHERE user_id IS NOT NULL AND day IS NOT NULL ORDER BY start_datetime, channel_group
), starts AS (
    SELECT user_id, min(start_date)::DATE AS subscribed_on FROM subscriptions JOIN owners USING (user_registration_id)
    GROUP BY ALL
)
SELECT month AS first_month, channel_group, count(*) AS players,
    count(*) FILTER (user_id IN (SELECT user_id FROM registrations)) AS registered,
    count(subscribed_on) AS subscribed, median(subscribed_on - day) AS median_days_to_subscribe
FROM firsts LEFT JOIN starts USING (user_id) GROUP BY month, channel_group
