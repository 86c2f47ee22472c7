CASE
    WHEN $value IS NULL THEN 'Unknown'
    WHEN regexp_matches(lower($value), 'once|one[\t-\r\x85\pZ-]?time|single') THEN 'One-time'
    ELSE 'Subscription'
END
