WITH texts (column_name, value) AS (
    SELECT 'start_datetime', start_datetime FROM user_play_session
    UNION ALL SELECT 'end_datetime', end_datetime FROM user_play_session
    UNION ALL SELECT 'start_date', start_date FROM user_plan
    UNION ALL SELECT 'end_date', end_date FROM user_plan
    UNION ALL SELECT 'payment_method_expiry', payment_method_expiry FROM user_payment_detail
)
SELECT column_name,
    CASE
        WHEN @text(value) IS NULL THEN 'missing'
        WHEN moment IS NOT NULL THEN 'form_' || @time_form(value)
        WHEN @wall_clock(value) >= TIMESTAMP '0001-01-01' THEN 'out_of_range'
        ELSE 'unreadable'
    END AS outcome,
    count(*) AS value_count, min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, @time(value) AS moment FROM texts) GROUP BY ALL
