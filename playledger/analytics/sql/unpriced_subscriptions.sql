SELECT plan_id,
    CASE
        WHEN plan_id IS NULL THEN 'no plan'
        WHEN billing_type IS NULL THEN 'unknown plan'
        WHEN cost_amount IS NULL THEN 'unreadable price'
        WHEN billing_type = 'One-time' AND start_date IS NULL THEN 'one-time payment without a start'
        WHEN billing_type <> 'One-time' AND start_date > end_date THEN 'ends before it starts'
    END AS cause,
    count(*) AS subscriptions, count(DISTINCT user_registration_id) AS registrations
FROM earnings
WHERE revenue_year = 2024 AND revenue = 0 AND cause IS NOT NULL AND (
    start_date BETWEEN lo AND hi OR overlap_days > 0 AND (billing_type IS DISTINCT FROM 'One-time' OR start_date IS NULL)
)
GROUP BY ALL
