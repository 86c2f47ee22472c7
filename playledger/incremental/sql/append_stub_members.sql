SELECT user_id, ip_address, social_media_handle, email, received_at IS NULL AS is_stub
FROM (SELECT * FROM profiles UNION ALL BY NAME SELECT user_id FROM sessions)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, ip_address, social_media_handle, email) = 1
