SELECT user_id,
    (SELECT count(*) FROM user_profile t WHERE t.user_id = user_ids.user_id) AS profile_rows,
    (SELECT count(*) FROM user_registration t WHERE t.user_id = user_ids.user_id) AS registration_rows,
    (SELECT count(*) FROM user_play_session t WHERE t.user_id = user_ids.user_id) AS session_rows
FROM user_ids
