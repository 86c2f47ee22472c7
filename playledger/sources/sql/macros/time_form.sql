CASE
    WHEN regexp_full_match($value, ' *\d{4}-\d\d?-\d\d? *') THEN 1
    WHEN regexp_full_match($value, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d? *') THEN 2
    WHEN regexp_full_match($value, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *') THEN 3
    WHEN regexp_full_match($value, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,9} *') THEN 4
    WHEN regexp_full_match($value, ' *\d\d?/\d\d?/\d{4} *') THEN 5
    WHEN regexp_full_match($value, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d? *') THEN 6
    WHEN regexp_full_match($value, ' *\d\d?-[A-Za-z]{3}-\d{4} *') THEN 7
    WHEN regexp_full_match($value, ' *\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)? *') THEN 8
    WHEN regexp_full_match($value, ' *\d\d/\d\d *') THEN 9
END
