SELECT source_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions, versions > 1 AS conflicting
FROM (
    SELECT 'user_profile', user_id, [ip_address, social_media_handle, email] FROM profiles
    UNION ALL SELECT 'user_registration', user_registration_id, [user_id::VARCHAR, username, email, first_name, last_name]
        FROM registrations
    UNION ALL SELECT 'user_payment_detail', payment_detail_id,
        [payment_method_code, payment_method_value, payment_method_expiry::VARCHAR] FROM payments
    UNION ALL SELECT 'user_play_session', play_session_id,
        [(user_id, start_datetime, end_datetime, total_score)::VARCHAR, channel_code, status_code] FROM sessions
) source_rows (source_name, key_value, content)
WHERE key_value IS NOT NULL GROUP BY source_name, key_value HAVING count(*) > 1
