SELECT user_registration_id, payment_detail_id, plan_id, start_date, end_date, overlap_days,
    recurring_revenue, one_time_revenue, revenue AS gross_revenue
FROM earnings WHERE revenue_year = 2024
