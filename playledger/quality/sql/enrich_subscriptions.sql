SELECT s.*, user_id, username, payment_method_code, payment_method_expiry
FROM subscriptions s
LEFT JOIN (SELECT DISTINCT * FROM registrations) r ON s.user_registration_id IS NOT DISTINCT FROM r.user_registration_id
LEFT JOIN payments p ON s.payment_detail_id IS NOT DISTINCT FROM p.payment_detail_id
