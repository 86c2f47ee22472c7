WITH channels AS (
    SELECT DISTINCT @text(play_session_channel_code) AS channel_code,
        @text(english_description) AS english_description, @text(french_description) AS french_description
    FROM channel_code
), statuses AS (
    SELECT DISTINCT @text(play_session_status_code) AS status_code,
        @text(english_description) AS english_description, @text(french_description) AS french_description
    FROM status_code
), frequencies AS (
    SELECT DISTINCT @text(payment_frequency_code) AS payment_frequency_code,
        @text(english_description) AS english_description, @text(french_description) AS french_description
    FROM plan_payment_frequency
), plans AS (
    SELECT * FROM (
        SELECT plan_id, @text(payment_frequency_code) AS payment_frequency_code, @money(cost_amount) AS cost_amount
        FROM plan_price
    ) LEFT JOIN frequencies USING (payment_frequency_code)
), terms AS (
    SELECT plan_id, cost_amount, @billing_type(english_description) AS billing_type,
        coalesce(@stated_periods(english_description), 12) AS periods_per_year,
        @stated_periods(english_description) IS NULL AS defaulted,
        if(billing_type = 'One-time', NULL, cost_amount::DECIMAL(38, 4) * periods_per_year) AS yearly_price
    FROM plans
), profiles AS (
    SELECT user_id, @text(ip_address) AS ip_address, @text(social_media_handle) AS social_media_handle,
        @text(email) AS email, received_at
    FROM user_profile
), registrations AS (
    SELECT user_registration_id, user_id, @text(username) AS username, @text(email) AS email,
        @text(first_name) AS first_name, @text(last_name) AS last_name
    FROM user_registration
), owners AS (
    SELECT user_registration_id, min(user_id) AS user_id FROM user_registration
    WHERE user_registration_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
), payments AS (
    SELECT payment_detail_id, @text(payment_method_code) AS payment_method_code,
        @text(payment_method_value) AS payment_method_value, @time(payment_method_expiry) AS payment_method_expiry
    FROM user_payment_detail
), subscriptions AS (
    SELECT user_registration_id, payment_detail_id, plan_id, @time(start_date) AS start_date, @time(end_date) AS end_date
    FROM user_plan
), earnings AS (
    -- Each subscription once for each of the years 2023 to 2025.
    SELECT *, make_timestamp(revenue_year, 1, 1, 0, 0, 0) AS lo, make_timestamp(revenue_year, 12, 31, 23, 59, 59) AS hi,
        greatest((epoch_us(least(end_date, hi)) - epoch_us(greatest(start_date, lo))) // 86400000000, 0) AS overlap_days,
        coalesce((yearly_price * overlap_days)::DOUBLE / dayofyear(hi), 0) AS recurring_revenue,
        coalesce(if(billing_type = 'One-time' AND start_date BETWEEN lo AND hi, cost_amount::DOUBLE, 0), 0)
            AS one_time_revenue,
        recurring_revenue + one_time_revenue AS revenue
    FROM (SELECT *, unnest([2023, 2024, 2025]) AS revenue_year FROM subscriptions) LEFT JOIN terms USING (plan_id)
), sessions AS (
    SELECT typed.*, (epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 AS duration_seconds,
        if(duration_seconds >= 0, duration_seconds, NULL) AS play_seconds,
        start_datetime::DATE AS day, date_trunc('month', start_datetime)::DATE AS month,
        @channel_group(english_description) AS channel_group
    FROM (
        SELECT play_session_id, user_id, @time(start_datetime) AS start_datetime, @time(end_datetime) AS end_datetime,
            @text(channel_code) AS channel_code, @text(status_code) AS status_code,
            @integer(total_score) AS total_score, received_at, user_play_session AS raw
        FROM user_play_session
    ) typed LEFT JOIN channels USING (channel_code)
), user_ids AS (
    SELECT user_id FROM (
        SELECT user_id FROM user_profile UNION SELECT user_id FROM user_registration
        UNION SELECT user_id FROM user_play_session
    ) WHERE user_id IS NOT NULL
), users AS (
    SELECT user_id, ip_address, social_media_handle, email FROM user_ids LEFT JOIN profiles USING (user_id)
), checks (position, label, violations) AS (
    VALUES
    (1, 'dim_user: user_id not null', (SELECT count(*) FROM users WHERE user_id IS NULL)),
    (2, 'dim_user_registration: user_registration_id not null',
        (SELECT count(DISTINCT registrations) FROM registrations WHERE user_registration_id IS NULL)),
    (3, 'dim_user_registration: user_id not null',
        (SELECT count(DISTINCT registrations) FROM registrations WHERE user_id IS NULL)),
    (4, 'dim_plan: plan_id not null', (SELECT count(*) FROM plans WHERE plan_id IS NULL)),
    (5, 'dim_plan: payment_frequency_code not null', (SELECT count(*) FROM plans WHERE payment_frequency_code IS NULL)),
    (6, 'dim_payment_frequency: payment_frequency_code not null',
        (SELECT count(*) FROM frequencies WHERE payment_frequency_code IS NULL)),
    (7, 'dim_channel: channel_code not null', (SELECT count(*) FROM channels WHERE channel_code IS NULL)),
    (8, 'dim_status: status_code not null', (SELECT count(*) FROM statuses WHERE status_code IS NULL)),
    (9, 'fact_play_session: play_session_id not null', (SELECT count(*) FROM sessions WHERE play_session_id IS NULL)),
    (10, 'fact_play_session: user_id not null', (SELECT count(*) FROM sessions WHERE user_id IS NULL)),
    (11, 'fact_play_session: channel_code not null', (SELECT count(*) FROM sessions WHERE channel_code IS NULL)),
    (12, 'fact_play_session: status_code not null', (SELECT count(*) FROM sessions WHERE status_code IS NULL)),
    (13, 'fact_user_plan: user_registration_id not null',
        (SELECT count(*) FROM subscriptions WHERE user_registration_id IS NULL)),
    (14, 'fact_user_plan: plan_id not null', (SELECT count(*) FROM subscriptions WHERE plan_id IS NULL)),
    (15, 'fact_payment_detail: payment_detail_id not null',
        (SELECT count(*) FROM payments WHERE payment_detail_id IS NULL)),
    (16, 'FK fact_play_session -> dim_user: user_id in child exists in parent user_id',
        (SELECT count(DISTINCT user_id) FROM sessions ANTI JOIN users USING (user_id))),
    (17, 'FK fact_play_session -> dim_channel: channel_code in child exists in parent channel_code',
        (SELECT count(DISTINCT channel_code) FROM sessions ANTI JOIN channels USING (channel_code))),
    (18, 'FK fact_play_session -> dim_status: status_code in child exists in parent status_code',
        (SELECT count(DISTINCT status_code) FROM sessions ANTI JOIN statuses USING (status_code))),
    (19, 'FK fact_user_plan -> dim_plan: plan_id in child exists in parent plan_id',
        (SELECT count(DISTINCT plan_id) FROM subscriptions ANTI JOIN plans USING (plan_id))),
    (20, 'FK fact_user_plan -> dim_user_registration: user_registration_id in child exists in parent user_registration_id',
        (SELECT count(DISTINCT user_registration_id) FROM subscriptions ANTI JOIN registrations USING (user_registration_id))),
    (21, 'FK fact_user_plan -> fact_payment_detail: payment_detail_id in child exists in parent payment_detail_id',
        (SELECT count(DISTINCT payment_detail_id) FROM subscriptions ANTI JOIN payments USING (payment_detail_id))),
    (22, 'fact_user_plan: start_date <= end_date', (SELECT count(*) FROM subscriptions WHERE start_date > end_date)),
    (23, 'fact_play_session: start_datetime <= end_datetime',
        (SELECT count(*) FROM sessions WHERE start_datetime > end_datetime))
), split_records AS (
    SELECT *, @csv_fields(record_line) AS fields, list_transform(
        @csv_fields(header_line),
        lambda h: lower(regexp_replace(
            regexp_replace(h, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '[\t-\r\x85\pZ/_-]+', '_', 'g'
        ))
    ) AS names
    FROM extract_record
), good_records AS (
    -- "field" maps each name of the header to its text.
    SELECT record_id, file_name, source_name, names,
        map(names, list_transform(names, lambda name, i: @text(fields[i]))) AS field
    FROM split_records
    WHERE len(fields) <= len(names) AND list_unique(names) = len(names)
)
