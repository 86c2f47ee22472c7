-- Payments a year; null if no keyword tells.
CASE
    WHEN lower($value) LIKE '%month%' THEN 12
    WHEN regexp_matches(lower($value), 'year|annual') THEN 1
    WHEN lower($value) LIKE '%week%' THEN 52
    WHEN lower($value) LIKE '%day%' THEN 365
    WHEN @billing_type($value) = 'One-time' THEN 0
END
