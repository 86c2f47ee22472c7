SELECT key_column, key_value, count(*) AS child_rows FROM (
    SELECT 'user_id' AS key_column, user_id::VARCHAR AS key_value FROM sessions ANTI JOIN profiles USING (user_id)
    UNION ALL SELECT 'channel_code', channel_code FROM sessions ANTI JOIN channels USING (channel_code)
    UNION ALL SELECT 'status_code', status_code FROM sessions ANTI JOIN statuses USING (status_code)
    UNION ALL SELECT 'plan_id', plan_id FROM subscriptions ANTI JOIN plans USING (plan_id)
    UNION ALL SELECT 'user_registration_id', user_registration_id
        FROM subscriptions ANTI JOIN registrations USING (user_registration_id)
    UNION ALL SELECT 'payment_detail_id', payment_detail_id FROM subscriptions ANTI JOIN payments USING (payment_detail_id)
)
WHERE key_value IS NOT NULL GROUP BY ALL
