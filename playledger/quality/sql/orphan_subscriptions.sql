SELECT 'plan_id' AS key_column, s.* FROM subscriptions s ANTI JOIN plans p ON s.plan_id IS NOT DISTINCT FROM p.plan_id
UNION ALL SELECT 'user_registration_id', s.* FROM subscriptions s
    ANTI JOIN registrations p ON s.user_registration_id IS NOT DISTINCT FROM p.user_registration_id
UNION ALL SELECT 'payment_detail_id', s.* FROM subscriptions s
    ANTI JOIN payments p ON s.payment_detail_id IS NOT DISTINCT FROM p.payment_detail_id
