SELECT file_name,
    CASE
        WHEN names IS NULL THEN 'broken quoting in header'
        WHEN list_unique(names) < len(names) THEN 'two columns with one name'
        WHEN fields IS NULL THEN 'broken quoting in record'
        WHEN len(fields) > len(names) THEN 'more fields than header'
        ELSE 'good'
    END AS outcome,
    count(*) AS records, min(record_id) AS first_record_id, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM split_records GROUP BY file_name, outcome
