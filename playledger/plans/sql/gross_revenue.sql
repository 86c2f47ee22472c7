SELECT 2024 AS revenue_year, count(*) AS subscriptions, coalesce(fsum(recurring_revenue), 0) AS recurring_revenue,
    coalesce(fsum(one_time_revenue), 0) AS one_time_revenue, coalesce(fsum(revenue), 0) AS gross_revenue
FROM earnings WHERE earnings.revenue_year = 2024
