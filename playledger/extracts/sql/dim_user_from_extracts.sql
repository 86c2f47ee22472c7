WITH mentions AS (
    SELECT *, @integer(field['user_id']) AS user_id FROM good_records
    WHERE source_name IN ('user_profile', 'user_registration', 'user_play_session')
)
SELECT user_id, field['ip_address'] AS ip_address, field['social_media_handle'] AS social_media_handle,
    field['email'] AS email, record_id IS NOT NULL AS has_profile
FROM (SELECT DISTINCT user_id FROM mentions WHERE user_id IS NOT NULL)
LEFT JOIN (SELECT * FROM mentions WHERE source_name = 'user_profile') USING (user_id)
