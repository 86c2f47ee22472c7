SELECT billing_type, count(DISTINCT user_registration_id) AS unique_users
FROM subscriptions JOIN terms USING (plan_id) GROUP BY ALL
