-- The fields of one CSV record, or null if its quoting is broken.
CASE WHEN regexp_full_match($value || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
    regexp_extract_all($value || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
) END
