SELECT plan_id AS from_plan_id, to_plan_id, count(*) AS moves, count(*) FILTER (next_start = end_date) AS seamless,
    count(*) FILTER (next_start > end_date) AS after_gap, moves - seamless - after_gap AS overlapping
FROM (
    SELECT *, lead(plan_id) OVER history AS to_plan_id, lead(start_date) OVER history AS next_start
    FROM (SELECT DISTINCT user_registration_id, plan_id, start_date, end_date FROM subscriptions)
    WHERE user_registration_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW history AS (PARTITION BY user_registration_id ORDER BY start_date, end_date NULLS LAST, plan_id)
)
WHERE to_plan_id IS NOT NULL GROUP BY plan_id, to_plan_id
