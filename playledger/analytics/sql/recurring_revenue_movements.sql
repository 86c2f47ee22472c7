WITH months AS (
    SELECT make_date(2024, unnest(range(1, 13)), 1) AS month
), rates AS (
    SELECT user_registration_id, month,
        coalesce(sum(yearly_price) FILTER (since <= month AND month < until), 0) AS a,
        coalesce(sum(yearly_price) FILTER (since <= month + INTERVAL 1 MONTH AND month + INTERVAL 1 MONTH < until), 0) AS b
    FROM (
        SELECT *, coalesce(start_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until,
            make_date(2024, unnest(range(1, 13)), 1) AS month
        FROM subscriptions JOIN terms USING (plan_id) WHERE user_registration_id IS NOT NULL
    ) GROUP BY ALL
)
SELECT month, coalesce(sum(a), 0) AS opening,
    coalesce(sum(b - a) FILTER (a = 0), 0) AS new_business,
    coalesce(sum(b - a) FILTER (a <> 0 AND b <> 0 AND b > a), 0) AS expansion,
    coalesce(sum(b - a) FILTER (a <> 0 AND b <> 0 AND b < a), 0) AS contraction,
    coalesce(sum(b - a) FILTER (b = 0), 0) AS churn,
    coalesce(sum(b), 0) AS closing
FROM months LEFT JOIN rates USING (month) GROUP BY ALL
