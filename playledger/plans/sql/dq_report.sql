SELECT position, label AS "check", if(violations = 0, 'PASS', 'FAIL') AS status,
    CASE WHEN position <= 15 THEN 'null_count=' WHEN position <= 21 THEN 'missing_keys_count=' ELSE 'violations=' END
        || violations AS detail
FROM checks
