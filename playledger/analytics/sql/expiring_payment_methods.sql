SELECT payment_detail_id, expiry, if(expiry < '2025-01-01', 'expired', 'expiring') AS state,
    count(*) AS subscriptions, coalesce(sum(yearly_price), 0) AS yearly_amount
FROM subscriptions JOIN terms USING (plan_id)
JOIN (SELECT payment_detail_id, max(payment_method_expiry) AS expiry FROM payments GROUP BY ALL) USING (payment_detail_id)
WHERE expiry < '2025-04-01' AND billing_type <> 'One-time'
    AND (start_date IS NULL OR start_date <= '2025-01-01') AND (end_date IS NULL OR end_date > '2025-01-01')
GROUP BY ALL
