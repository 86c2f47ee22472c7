WITH entries (plan_id, moment, days, amount) AS (
    SELECT plan_id, greatest(start_date, lo) + to_days(unnest(range(overlap_days))), 1, yearly_price::DOUBLE / 366
    FROM earnings WHERE revenue_year = 2024 AND billing_type <> 'One-time'
    UNION ALL SELECT plan_id, start_date, 0, one_time_revenue FROM earnings WHERE revenue_year = 2024 AND one_time_revenue <> 0
    UNION ALL SELECT plan_id, make_date(2024, unnest(range(1, 13)), 1), 0, 0 FROM terms
)
SELECT plan_id, date_trunc('month', moment)::DATE AS month, sum(days)::BIGINT AS billed_days, fsum(amount) AS revenue
FROM entries GROUP BY ALL
