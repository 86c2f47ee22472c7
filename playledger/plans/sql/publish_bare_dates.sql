WITH times (table_name, column_name, moment) AS (
    SELECT 'fact_play_session', 'start_datetime', start_datetime FROM sessions
    UNION ALL SELECT 'fact_play_session', 'end_datetime', end_datetime FROM sessions
    UNION ALL SELECT 'fact_user_plan', 'start_date', start_date FROM subscriptions
    UNION ALL SELECT 'fact_user_plan', 'end_date', end_date FROM subscriptions
    UNION ALL SELECT 'fact_payment_detail', 'payment_method_expiry', payment_method_expiry FROM payments
), widths AS (
    SELECT column_name, CASE
        WHEN bool_and(epoch_us(moment) % 86400000000 = 0) THEN 10
        WHEN bool_and(epoch_us(moment) % 1000000 = 0) THEN 19
        WHEN bool_and(epoch_us(moment) % 1000 = 0) THEN 23
        ELSE 26
    END AS width
    FROM times GROUP BY column_name
)
SELECT table_name, column_name, left(strftime(moment, '%Y-%m-%d %H:%M:%S.%f'), width) AS written, count(*) AS row_count
FROM times JOIN widths USING (column_name)
GROUP BY ALL
