WITH runs AS (
    SELECT user_id, count(DISTINCT day)::INTEGER AS longest_days, min(day) AS streak_start, max(day) AS streak_end
    FROM (
        SELECT user_id, day, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run
        FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL
    ) GROUP BY user_id, run
)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS streaks, longest_days, streak_start, streak_end
FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_days DESC, streak_start) = 1
