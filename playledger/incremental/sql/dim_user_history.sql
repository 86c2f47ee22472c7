WITH deliveries AS (
    SELECT DISTINCT ON (user_id, received_at) *, [ip_address, social_media_handle, email] AS attributes
    FROM profiles WHERE user_id IS NOT NULL ORDER BY ip_address DESC, social_media_handle DESC, email DESC
), versions AS (
    SELECT * FROM deliveries
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY user_id ORDER BY received_at)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version_no, ip_address, social_media_handle, email,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY user_id ORDER BY received_at)
