WITH RECURSIVE tokens AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS token FROM (
        SELECT user_id, email FROM profiles UNION ALL SELECT user_id, email FROM registrations
        UNION ALL SELECT user_id, payment_method_value
        FROM subscriptions JOIN owners USING (user_registration_id) JOIN payments USING (payment_detail_id)
    ) WHERE token LIKE '%@%' OR regexp_full_match(token, '\d{12,19}')
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM registrations)
    WHERE user_id IS NOT NULL
    UNION
    SELECT b.user_id, origin FROM reached JOIN tokens a USING (user_id) JOIN tokens b USING (token) WHERE origin < b.user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
