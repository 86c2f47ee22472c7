WITH mentions AS (
    SELECT *, false AS is_stub FROM profiles UNION ALL BY NAME SELECT user_id, received_at, true AS is_stub FROM sessions
), earlier AS (
    SELECT DISTINCT ON (user_id) * FROM mentions WHERE received_at < '2024-07-01'
    ORDER BY is_stub, received_at DESC, ip_address DESC, social_media_handle DESC, email DESC
), later AS (
    SELECT DISTINCT ON (user_id) * FROM mentions WHERE user_id IS NOT NULL
    ORDER BY is_stub, received_at DESC, ip_address DESC, social_media_handle DESC, email DESC
), compared AS (
    SELECT later.*, earlier.is_stub AS was_stub, concat_ws(',',
        if(earlier.ip_address IS DISTINCT FROM later.ip_address, 'ip_address', NULL),
        if(earlier.social_media_handle IS DISTINCT FROM later.social_media_handle, 'social_media_handle', NULL),
        if(earlier.email IS DISTINCT FROM later.email, 'email', NULL)
    ) AS changed_columns
    FROM later LEFT JOIN earlier USING (user_id)
)
SELECT user_id,
    CASE WHEN was_stub IS NULL THEN 'added' WHEN was_stub AND NOT is_stub THEN 'filled'
        WHEN changed_columns <> '' THEN 'changed' END AS change_type,
    ip_address, social_media_handle, email, changed_columns
FROM compared WHERE change_type IS NOT NULL
