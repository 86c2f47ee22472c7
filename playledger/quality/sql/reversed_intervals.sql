SELECT *, (epoch_us(start_at) - epoch_us(end_at)) / 1e6 AS seconds_reversed FROM (
    SELECT 'fact_play_session', play_session_id, start_datetime, end_datetime FROM sessions
    UNION ALL SELECT 'fact_user_plan', user_registration_id, start_date, end_date FROM subscriptions
) intervals (table_name, row_key, start_at, end_at)
WHERE start_at > end_at
