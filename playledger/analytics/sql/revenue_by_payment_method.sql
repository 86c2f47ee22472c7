SELECT coalesce(payment_method_code, 'Unknown') AS payment_method, revenue_year,
    count(*) FILTER (revenue <> 0) AS earning_subscriptions, fsum(revenue) AS revenue
FROM earnings LEFT JOIN (
    SELECT DISTINCT ON (payment_detail_id) * FROM payments
    ORDER BY payment_method_expiry DESC NULLS LAST, payment_method_code NULLS LAST
) USING (payment_detail_id)
GROUP BY ALL
