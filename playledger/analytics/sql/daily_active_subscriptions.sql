WITH calendar AS (
    SELECT day, unnest(['Subscription', 'One-time', 'Unknown']) AS billing_type
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days (day)
)
SELECT day::DATE AS day, calendar.billing_type, count(plan_id) AS subscriptions,
    count(DISTINCT user_registration_id) AS registrations
FROM calendar LEFT JOIN (SELECT * FROM subscriptions JOIN terms USING (plan_id)) held
    ON held.billing_type = calendar.billing_type
    AND coalesce(start_date, '-infinity') <= day AND day < coalesce(end_date, 'infinity')
GROUP BY ALL
