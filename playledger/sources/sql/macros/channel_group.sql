CASE
    WHEN $value IS NULL THEN 'Unknown'
    WHEN regexp_matches(lower($value), 'mobile|app|ios|android') THEN 'Mobile App'
    WHEN regexp_matches(lower($value), 'web|online|browser') THEN 'Online'
    ELSE 'Other'
END
