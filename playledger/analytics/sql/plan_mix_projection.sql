WITH RECURSIVE states AS (
    SELECT user_registration_id, step, coalesce(
        first(plan_id ORDER BY start_date DESC NULLS LAST, plan_id DESC) FILTER (
            plan_id IS NOT NULL AND coalesce(start_date, '-infinity') <= DATE '2024-01-01' + to_months(step)
            AND DATE '2024-01-01' + to_months(step) < coalesce(end_date, 'infinity')
        )::VARCHAR, 'none') AS state
    FROM (SELECT *, unnest(range(13))::INTEGER AS step FROM subscriptions WHERE user_registration_id IS NOT NULL)
    GROUP BY ALL
), chances AS (
    SELECT a.state, b.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM states a JOIN states b ON a.user_registration_id = b.user_registration_id AND b.step = a.step + 1
    GROUP BY a.state, b.state
), mix AS (
    SELECT 0 AS months_ahead, state, count(*)::DOUBLE AS expected FROM states WHERE step = 12 GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, coalesce(target, state), sum(expected * coalesce(chance, 1))
    FROM mix LEFT JOIN chances USING (state) WHERE months_ahead < 12 GROUP BY 1, 2
)
SELECT months_ahead, state, coalesce(expected, 0) AS registrations
FROM (SELECT unnest(range(1, 13))::INTEGER AS months_ahead, state FROM (SELECT DISTINCT state FROM states))
LEFT JOIN mix USING (months_ahead, state)
