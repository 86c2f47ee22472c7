WITH required (source_name, fact, name) AS (
    SELECT 'user_play_session', 'fact_play_session', unnest(['play_session_id', 'user_id', 'channel_code', 'status_code'])
    UNION ALL SELECT 'user_plan', 'fact_user_plan', unnest(['user_registration_id', 'plan_id'])
    UNION ALL SELECT 'user_payment_detail', 'fact_payment_detail', 'payment_detail_id'
), ordered (source_name, fact, earlier, later) AS (
    VALUES ('user_play_session', 'fact_play_session', 'start_datetime', 'end_datetime'),
        ('user_plan', 'fact_user_plan', 'start_date', 'end_date')
), verdicts AS (
    SELECT file_name, fact || ': ' || name || ' not null' AS "check",
        if(name LIKE '%id', @integer(field[name]) IS NULL, field[name] IS NULL) AS violated
    FROM good_records JOIN required USING (source_name) WHERE name IN names
    UNION ALL
    SELECT file_name, fact || ': ' || earlier || ' <= ' || later, @time(field[earlier]) > @time(field[later])
    FROM good_records JOIN ordered USING (source_name) WHERE earlier IN names AND later IN names
)
SELECT file_name, "check", count(*) AS records, count(*) FILTER (violated) AS violations,
    if(violations = 0, 'PASS', 'FAIL') AS status
FROM verdicts GROUP BY file_name, "check"
