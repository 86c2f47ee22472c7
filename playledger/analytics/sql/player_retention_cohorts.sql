WITH cohorts AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_players, cohort_size, active_players / cohort_size AS retention
FROM sessions JOIN cohorts USING (user_id) WHERE month IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
