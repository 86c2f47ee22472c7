SELECT unnest(raw), reasons FROM (
    SELECT raw, concat_ws(',',
        if(play_session_id IS NULL, 'null_session_id', NULL),
        if(user_id IS NULL, 'null_user_id', NULL),
        if(s.channel_code IS NULL, 'null_channel', NULL),
        if(s.status_code IS NULL, 'null_status', NULL),
        if(s.channel_code IS DISTINCT FROM channels.channel_code, 'unknown_channel', NULL),
        if(s.status_code IS DISTINCT FROM statuses.status_code, 'unknown_status', NULL),
        if(start_datetime > end_datetime, 'reversed_interval', NULL)
    ) AS reasons
    FROM sessions s LEFT JOIN channels USING (channel_code) LEFT JOIN statuses USING (status_code)
) WHERE reasons <> ''
