WITH tenures AS (
    SELECT billing_type, coalesce(end_date <= '2025-04-01', false) AS has_ended,
        ((epoch_us(least(end_date, TIMESTAMP '2025-04-01')) - epoch_us(start_date)) // 86400000000)::INTEGER AS tenure_days
    FROM subscriptions JOIN terms USING (plan_id)
    WHERE start_date < '2025-04-01' AND (end_date IS NULL OR end_date >= start_date)
), steps AS (
    SELECT billing_type, tenure_days,
        (SELECT count(*) FROM tenures o WHERE o.billing_type = t.billing_type AND o.tenure_days >= t.tenure_days) AS at_risk,
        ended
    FROM (SELECT billing_type, tenure_days, count(*) AS ended FROM tenures WHERE has_ended GROUP BY ALL) t
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY billing_type ORDER BY tenure_days) AS survival FROM steps
