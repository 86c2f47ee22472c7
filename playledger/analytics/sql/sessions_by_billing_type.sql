WITH held AS (
    SELECT DISTINCT ON (s.user_id, start_datetime) s.user_id, start_datetime, billing_type
    FROM subscriptions JOIN terms USING (plan_id) JOIN owners USING (user_registration_id)
    JOIN sessions s ON s.user_id = owners.user_id
        AND coalesce(start_date, '-infinity') <= start_datetime AND start_datetime < coalesce(end_date, 'infinity')
    ORDER BY start_date DESC NULLS LAST, plan_id DESC
)
SELECT month, channel_group, coalesce(billing_type, 'Free') AS billing_type, count(*) AS sessions,
    count(DISTINCT user_id) AS players, avg(play_seconds) AS mean_duration
FROM sessions LEFT JOIN held USING (user_id, start_datetime)
WHERE start_datetime IS NOT NULL GROUP BY ALL
