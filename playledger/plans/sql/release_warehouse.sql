SELECT test_name, offending, offending = 0 AS passed FROM (
    VALUES
    ('dq_all_pass', (SELECT count(*) FROM checks WHERE violations > 0)),
    ('fk_fact_play_session_user', (SELECT count(*) FROM sessions ANTI JOIN users USING (user_id))),
    ('fk_fact_user_plan_plan', (SELECT count(*) FROM subscriptions ANTI JOIN plans USING (plan_id))),
    ('sessions_by_channel_exists', (SELECT (count(*) = 0)::BIGINT FROM sessions))
) tests (test_name, offending)
