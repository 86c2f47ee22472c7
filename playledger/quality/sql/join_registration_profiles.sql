SELECT user_registration_id, r.user_id, username, r.email AS email_registration, ip_address, p.email AS email_profile,
    lower(trim(r.email, ' ')) = lower(trim(p.email, ' ')) AS emails_agree
FROM (SELECT DISTINCT * FROM registrations) r LEFT JOIN profiles p ON r.user_id IS NOT DISTINCT FROM p.user_id
