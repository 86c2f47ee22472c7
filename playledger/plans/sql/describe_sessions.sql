SELECT play_session_id, user_id, start_datetime, channels.english_description AS channel_description,
    statuses.english_description AS status_description, channel_group,
    coalesce(user_id IN (SELECT user_id FROM registrations), false) AS is_registered
FROM sessions LEFT JOIN channels USING (channel_code) LEFT JOIN statuses USING (status_code)
