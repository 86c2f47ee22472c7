WITH codes AS (
    SELECT record_id, source_name, source_name = 'channel_code' AS is_channel,
        field[list_filter(
            if(source_name = 'channel_code',
                ['channel_code', 'play_session_channel_code', 'code'],
                ['payment_frequency_code', 'frequency_code', 'payment_frequency']),
            lambda c: c IN names
        )[1]] AS code,
        field[if('english_description' IN names, 'english_description', 'french_description')] AS description,
        list_has_any(names, ['english_description', 'french_description']) AS is_described
    FROM good_records WHERE source_name IN ('channel_code', 'plan_payment_frequency')
)
SELECT record_id, source_name, code, description,
    if(is_channel, if(is_described, @channel_group(description), code), @billing_type(description)) AS label,
    CASE WHEN NOT is_channel AND (description IS NOT NULL OR NOT is_described)
        THEN coalesce(@stated_periods(description), 12) END AS periods_per_year
FROM codes
