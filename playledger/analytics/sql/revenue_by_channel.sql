WITH shares AS (
    SELECT user_id, channel_group, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM sessions WHERE year(day) = 2024 GROUP BY user_id, channel_group
)
SELECT channel_group, fsum(amount) AS revenue FROM (
    SELECT coalesce(channel_group, 'No play') AS channel_group, revenue * coalesce(share, 1) AS amount
    FROM earnings LEFT JOIN owners USING (user_registration_id) LEFT JOIN shares USING (user_id)
    WHERE revenue_year = 2024
    UNION ALL SELECT unnest(['Mobile App', 'Online', 'Other', 'Unknown', 'No play']), 0
) GROUP BY ALL
