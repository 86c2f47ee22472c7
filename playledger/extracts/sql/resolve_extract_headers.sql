WITH aliases (source_name, candidates) AS (
    VALUES
    ('plan_price', ['payment_frequency_code', 'payment_frequency', 'payment_freq_code', 'frequency_code']),
    ('plan_payment_frequency', ['payment_frequency_code', 'frequency_code', 'payment_frequency']),
    ('channel_code', ['channel_code', 'play_session_channel_code', 'code']),
    ('status_code', ['status_code', 'play_session_status_code', 'code'])
), wanted (source_name, kept_names) AS (
    VALUES
    ('user_profile', ['user_id', 'ip_address', 'social_media_handle', 'email']),
    ('user_registration', ['user_registration_id', 'user_id', 'username', 'email', 'first_name', 'last_name']),
    ('user_plan', ['user_registration_id', 'payment_detail_id', 'plan_id', 'start_date', 'end_date']),
    ('user_payment_detail', ['payment_detail_id', 'payment_method_code', 'payment_method_value', 'payment_method_expiry']),
    ('user_play_session',
        ['play_session_id', 'user_id', 'start_datetime', 'end_datetime', 'channel_code', 'status_code', 'total_score']),
    ('plan_price', ['plan_id', 'payment_frequency_code', 'cost_amount']),
    ('plan_payment_frequency', ['payment_frequency_code', 'english_description', 'french_description']),
    ('channel_code', ['channel_code', 'english_description', 'french_description']),
    ('status_code', ['status_code', 'english_description', 'french_description'])
), header_fields AS (
    SELECT *, unnest(names) AS name, generate_subscripts(names, 1)::INTEGER AS position
    FROM (SELECT source_name, header_line, names, count(*) AS records FROM split_records GROUP BY ALL)
), renamed AS (
    SELECT *, if(name = list_filter(candidates, lambda c: c IN names)[1], candidates[1], name) AS column_name
    FROM header_fields LEFT JOIN aliases USING (source_name) LEFT JOIN wanted USING (source_name)
)
SELECT source_name, header_line, position, column_name, column_name <> name AS aliased,
    coalesce(list_contains(kept_names, column_name), false) AS kept,
    count(*) OVER (PARTITION BY source_name, header_line, column_name) > 1 AS clash, records
FROM renamed
