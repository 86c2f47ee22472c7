SELECT user_registration_id, payment_detail_id, plan_id, billing_type, (step + 1)::INTEGER AS charge_no,
    start_date + CASE periods_per_year
        WHEN 12 THEN to_months(step) WHEN 1 THEN to_years(step) WHEN 52 THEN to_days(7 * step) ELSE to_days(step)
    END AS due_at,
    cost_amount AS amount
FROM (
    SELECT *, unnest(range(if(billing_type = 'One-time', 1, DATE '2025-01-01' - start_date::DATE))) AS step
    FROM subscriptions JOIN terms USING (plan_id)
    WHERE cost_amount IS NOT NULL
)
WHERE year(due_at) = 2024 AND (billing_type = 'One-time' OR end_date IS NULL OR end_date > due_at)
