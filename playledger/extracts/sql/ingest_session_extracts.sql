SELECT *, (epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 AS duration_seconds
FROM (
    SELECT record_id, @integer(field['play_session_id']) AS play_session_id, @integer(field['user_id']) AS user_id,
        @time(field['start_datetime']) AS start_datetime, @time(field['end_datetime']) AS end_datetime,
        field['channel_code'] AS channel_code, field['status_code'] AS status_code,
        @integer(field['total_score']) AS total_score
    FROM good_records WHERE source_name = 'user_play_session'
)
